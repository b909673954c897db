"""A probability model for a binary outcome with categorical features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.functions.columns import sum_or_zero
from panewise.operators.layout import cached
from panewise.operators.lookup import lookup
from panewise.sinks.outputs import Snapshot
from panewise.sources.literals import literal_collection


class RateModel:
    """Predicts the positive rate per feature combination, smoothed towards the global rate.

    A combination with n rows and c positives predicts ``(c + k * global_rate) / (n + k)``, the mean
    of a beta posterior with a prior weight of k rows. Training is a single aggregation and the
    model is a table, so it scales to any number of combinations. Null is a valid feature value.
    """

    def __init__(self, table: Snapshot, feature_cols: Sequence[str]):
        self._table = table
        self._features = list(feature_cols)

    def train(
        self, training_df: DataFrame, label_col: str, prior_weight: float = 20.0
    ) -> None:
        """Fit and save a new model version. The null ``combination`` row holds the global rate."""
        counts = training_df.groupBy(*self._features).agg(
            F.count("*").alias("trials"), F.count_if(label_col).alias("outcomes")
        )
        with cached(counts):
            trials, positives = counts.agg(
                sum_or_zero("trials"), sum_or_zero("outcomes")
            ).first()
            # A pseudocount of 0.5 keeps the global rate, and so every prediction, inside (0, 1).
            global_rate = (positives + 0.5) / (trials + 1)
            smoothed = (F.col("outcomes") + prior_weight * global_rate) / (
                F.col("trials") + prior_weight
            )
            fallback_df = literal_collection(
                training_df.sparkSession,
                [(None, global_rate)],
                "combination string, probability double",
            )
            self._table.replace(
                fallback_df.union(counts.select(self._combination(), smoothed))
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` from the stored model. Unseen combinations get the global rate."""
        model_df = self._table.read()
        global_rate = (
            model_df.filter("combination IS NULL").select("probability").scalar()
        )
        scored_df = lookup(
            df.withColumn("combination", self._combination()), model_df, ["combination"]
        )
        return scored_df.select(
            *df.columns, F.coalesce("probability", global_rate).alias("probability")
        )

    def _combination(self) -> Column:
        return F.to_json(F.struct(*self._features))


def log_loss(label_col: str, probability_col: str = "probability") -> Column:
    """Return an aggregate expression for the mean log loss, using the natural logarithm."""
    predicted = F.col(probability_col)
    return F.avg(-F.log(F.when(F.col(label_col), predicted).otherwise(1 - predicted)))
