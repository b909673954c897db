"""Row-level transformations of page view fields."""

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import lru_cache
from typing import Any
from urllib.parse import unquote_to_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.time import SECOND_MS
from panewise.operators.expressions import evaluate_expressions
from panewise.operators.user_code import RecordFunction, process_records
from panewise.operators.watermarks import TumblingWindows
from panewise.plans.tables import read_table

VIEW_EXPRESSIONS = {
    "view_id": "tmp.view_id",
    "app_version": "tmp.device.app_version",
    "load_seconds": "tmp.load_ms / 1000",
    "slow_phone": "tmp.device.platform = 'phone' AND tmp.load_ms > 1000",
}

# Event times in the range [_EARLIEST_MS, _END_MS) can be represented as timestamps.
_EARLIEST_MS, _END_MS = (
    int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) * SECOND_MS
    for year in (1900, 2200)
)


def record_expressions(
    spark: SparkSession,
    data_dir: str,
    expressions: Mapping[str, str] = VIEW_EXPRESSIONS,
) -> DataFrame:
    """Evaluate SQL expression strings against each page view, aliased as ``tmp``."""
    return evaluate_expressions(
        read_table(spark, data_dir, "page_view_log"), expressions
    )


def event_time_assignment(
    spark: SparkSession,
    data_dir: str,
    windows: TumblingWindows = TumblingWindows(5 * SECOND_MS, lateness_ms=SECOND_MS),
) -> DataFrame:
    """Return each view's event time and its window's start, end and expiry.

    All four are null if the event time falls outside the years 1900 to 2199.
    """
    event_ms = F.when(
        F.col("event_ms").between(_EARLIEST_MS, _END_MS - 1), F.col("event_ms")
    )
    return read_table(spark, data_dir, "page_view_log").select(
        "view_id",
        F.timestamp_millis(event_ms).alias("event_time"),
        F.timestamp_millis(windows.start(event_ms)).alias("window_start"),
        F.timestamp_millis(windows.end(event_ms)).alias("window_end"),
        F.timestamp_millis(windows.expiry(event_ms)).alias("expires_at"),
    )


def experiment_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each view into one row per non-empty experiment arm, with its array index."""
    arms = F.posexplode("experiments").alias("list_index", "experiment")
    views = read_table(spark, data_dir, "page_view_log")
    return views.select("view_id", "member_id", arms).filter(F.col("experiment") != "")


class QueryParameters(RecordFunction):
    """Emits the index, name and value of each parameter in a record's ``query_string``.

    Malformed percent escapes are left as is, whereas Spark's ``url_decode`` rejects the whole
    string.
    """

    schema = "param_index int, param_name string, param_value string"

    def setup(self) -> None:
        self._decode = lru_cache(maxsize=4096)(_decode_component)

    def process(self, record: Mapping[str, Any]) -> Iterator[tuple]:
        for index, param in enumerate(filter(None, record["query_string"].split("&"))):
            name, separator, value = param.partition("=")
            yield index, self._decode(name), self._decode(value) if separator else None


def _decode_component(text: str) -> str:
    return unquote_to_bytes(text.replace("+", " ")).decode(errors="replace")


def query_string_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each view's URL query string into one row per decoded parameter."""
    queries = read_table(spark, data_dir, "page_view_log").select(
        "view_id", "query_string"
    )
    non_null_queries = queries.filter("query_string IS NOT NULL")
    return process_records(
        non_null_queries, QueryParameters(), QueryParameters.schema, keep=["view_id"]
    )
