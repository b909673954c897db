"""Word count transformations on a text column, for use with ``DataFrame.transform``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.functions.columns import sum_or_zero
from panewise.functions.text import ASCII_WORD, extract_words


def count_words(rows: DataFrame, text: str, rule: str = ASCII_WORD) -> DataFrame:
    """Return a single row with the total word count in ``words``."""
    return rows.agg(sum_or_zero(F.array_size(extract_words(text, rule))).alias("words"))


def count_each_word(rows: DataFrame, text: str, rule: str = ASCII_WORD) -> DataFrame:
    """Return the total count (``occurrences``) and document frequency (``texts``) per ``word``.

    Each text emits both its full and its deduplicated word list. Both counts can then be partially
    aggregated, so a task shuffles one row per distinct word instead of one per (word, text) pair.
    """
    word_arrays = rows.select(extract_words(text, rule).alias("_words")).select(
        F.posexplode(F.array("_words", F.array_distinct("_words"))).alias(
            "_list", "_words"
        )
    )
    return (
        word_arrays.select("_list", F.explode("_words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("_list") == 0).alias("occurrences"),
            F.count_if(F.col("_list") == 1).alias("texts"),
        )
    )


def word_statistics(rows: DataFrame, text: str, rule: str = ASCII_WORD) -> DataFrame:
    """Return one row of ``texts`` (non-null), ``words``, ``distinct_words``, ``longest_word``."""
    # Count each text once: at its first word, or at the null row emitted when it has no words.
    tokens = rows.filter(F.col(text).isNotNull()).select(
        F.posexplode_outer(extract_words(text, rule)).alias("position", "word")
    )
    word_counts = tokens.groupBy("word").agg(
        F.count("word").alias("occurrences"),
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("texts"),
    )
    return word_counts.agg(
        sum_or_zero("texts").alias("texts"),
        sum_or_zero("occurrences").alias("words"),
        F.count("word").alias("distinct_words"),
        F.coalesce(F.max(F.length("word")), F.lit(0)).alias("longest_word"),
    )
