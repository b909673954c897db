"""Click probability prediction for impressions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.rate_model import RateModel, log_loss
from panewise.plans.promotions.rules import (
    read_clicked_impressions,
    read_real_impressions,
)
from panewise.session import materialize, new_work_folder
from panewise.sinks.outputs import Snapshot

logger = logging.getLogger(__name__)

# Impressions whose ID is divisible by this value are held out: scored but excluded from training.
_HOLDOUT_MODULUS = 5


def click_probability_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a model on campaign and slot, and predict each real impression's click probability.

    Writes the ``model`` and an ``evaluation`` with its holdout log loss under ``folder``.
    """
    folder = folder or new_work_folder(spark, "click-model")
    labelled = materialize(
        read_real_impressions(spark, data_dir, "campaign", "slot")
        .join(read_clicked_impressions(spark, data_dir), "impression_id", "left")
        .withColumn("clicked", F.col("clicked").isNotNull())
        .withColumn("held_out", F.col("impression_id") % _HOLDOUT_MODULUS == 0),
        "labelled-impressions",
    )
    model = RateModel(Snapshot(spark, f"{folder}/model"), ["campaign", "slot"])
    model.train(labelled.filter("NOT held_out"), "clicked")
    predictions = model.score(labelled)

    evaluation = Snapshot(spark, f"{folder}/evaluation")
    metrics = (F.count("*").alias("held_out"), log_loss("clicked").alias("log_loss"))
    evaluation.replace(predictions.filter("held_out").agg(*metrics))
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "On %d held-out impressions the log loss is %s", *evaluation.read().first()
        )
    return predictions.select("impression_id", "held_out", "clicked", "probability")
