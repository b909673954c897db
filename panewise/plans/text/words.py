"""Word counts over the site's text sources."""

from pyspark.sql import DataFrame, SparkSession

from panewise.functions.text import ASCII_WORD
from panewise.operators.sets import union_labelled
from panewise.operators.words import count_each_word, count_words, word_statistics
from panewise.plans.tables import read_table
from panewise.session import new_work_folder
from panewise.sources.files import read_lines

# Maps each text source to its (table, column).
_TEXT_SOURCES = {
    "files": ("text_files", "body"),
    "profiles": ("member_profiles", "about"),
    "messages": ("message_log", "msg_value"),
}


def count_words_in_files(
    spark: SparkSession, path: str, word_pattern: str = ASCII_WORD
) -> DataFrame:
    """Count the words in a text file or a folder of text files, reading line by line."""
    return read_lines(spark, path).transform(count_words, "line", word_pattern)


def word_total(
    spark: SparkSession, data_dir: str, word_pattern: str = ASCII_WORD
) -> DataFrame:
    """Export all stored files as plain text and count the words in the export."""
    export_dir = new_work_folder(spark, "text-export")
    read_table(spark, data_dir, "text_files").select("body").dropna().write.text(
        export_dir
    )
    return count_words_in_files(spark, export_dir, word_pattern)


def word_frequencies(
    spark: SparkSession, data_dir: str, word_pattern: str = ASCII_WORD
) -> DataFrame:
    """Compute each word's total count and document frequency across the stored files."""
    files = read_table(spark, data_dir, "text_files")
    return files.transform(count_each_word, "body", word_pattern).withColumnRenamed(
        "texts", "files"
    )


def word_stats_by_source(
    spark: SparkSession, data_dir: str, word_pattern: str = ASCII_WORD
) -> DataFrame:
    """Compute word statistics for files, profiles and messages, with one row per source."""
    statistics = {
        source: read_table(spark, data_dir, table).transform(
            word_statistics, column, word_pattern
        )
        for source, (table, column) in _TEXT_SOURCES.items()
    }
    return union_labelled(statistics, "source")
