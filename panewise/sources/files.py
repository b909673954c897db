"""Readers for landing directories and line-delimited text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from panewise.functions.text import lines

# Session config key and default for how long a stream tracks the files it has processed.
MAX_FILE_AGE_SETTING = "spark.panewise.fileMemory"
_DEFAULT_MAX_FILE_AGE = "36500d"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes every file once.

    By default, Spark silently skips a file that arrives with a week-old modification time. Avoiding
    this means the query has to track the name of every processed file. If files are known to arrive
    in modification time order, use ``MAX_FILE_AGE_SETTING`` to bound that state: a file more than
    that much older than the latest file is evicted, or skipped if it has not been read yet.
    """
    max_file_age = spark.conf.get(MAX_FILE_AGE_SETTING, _DEFAULT_MAX_FILE_AGE)
    reader = spark.readStream.option("maxFileAge", max_file_age)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one ``line`` per row. Large files are split across tasks."""
    return spark.read.text(path).toDF("line")


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a landing directory's files as ``file_name``, ``line_no`` (1-based) and ``line``.

    Line numbering requires the whole file, so files are not split across tasks.
    """
    files_df = file_stream_reader(spark, files_per_batch).text(path, wholetext=True)
    # Spark URI-encodes the file name. Escape literal plus signs so they are not decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines_df = files_df.select(
        file_name.alias("file_name"),
        F.posexplode(lines("value")).alias("line_no", "line"),
    )
    return lines_df.withColumn("line_no", F.col("line_no") + 1)
