"""Ingest text files from a watched folder as a stream of lines."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.plans.tables import read_table
from panewise.session import default_settings, new_work_folder
from panewise.sinks.text_files import write_text_files
from panewise.sources.files import stream_lines
from panewise.streaming.runs import Mode, Run

# The default open cost limits each task to 32 files, however small, which yields tiny output files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def ingest_lines(run: Run, inbox_dir: str) -> DataFrame:
    """Append the numbered lines of unprocessed files and return all lines ingested so far.

    A live run also picks up files that arrive while it is running.
    """
    with default_settings(run.spark, _SMALL_FILE_SETTINGS):
        return run.to_files(
            stream_lines(run.spark, inbox_dir, run.files_per_batch), "lines"
        )


def text_file_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Replay the stored files into a watched folder in landing-time order and return their lines.

    The stream resumes after each batch of files is written and reads only the new files.
    """
    run = Run(spark, folder or new_work_folder(spark, "inbox"), Mode.CATCH_UP)
    inbox_dir = run.path("inbox")
    file_name = F.concat("file_id", F.lit(".txt"))
    for files in _split_by_landing_time(
        read_table(spark, data_dir, "text_files"), num_batches
    ):
        write_text_files(files, inbox_dir, file_name, "body")
        lines = ingest_lines(run, inbox_dir)
    file_id = F.substring_index("file_name", ".", 1).cast("bigint").alias("file_id")
    return lines.select(file_id, "line_no", "line")


def _split_by_landing_time(files: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split the files into ``num_splits`` equal-width ranges of ``landed_at``."""
    landed_us = F.unix_micros("landed_at")
    min_us, max_us = (
        bound or 0 for bound in files.agg(F.min(landed_us), F.max(landed_us)).first()
    )
    boundaries = [
        min_us + (max_us + 1 - min_us) * i // num_splits for i in range(num_splits + 1)
    ]
    return [
        files.filter((landed_us >= start) & (landed_us < end))
        for start, end in pairwise(boundaries)
    ]
