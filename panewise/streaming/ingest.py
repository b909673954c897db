"""Parse raw topic messages into a typed table and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panewise.sinks.outputs import Output, fan_out
from panewise.sources.json_records import OK, parse_json_record
from panewise.sources.logs import ARRIVAL_ORDER
from panewise.streaming.steps import Step


def ingest_records(
    step: Step,
    records: DataFrame,
    schema: StructType,
    typed: Output,
    quarantine: Output,
) -> None:
    """Deduplicate and parse records, and write the valid ones to ``typed``.

    Invalid records go to ``quarantine`` with their raw bytes, ``status`` and ``fault``.
    """
    parsed_df = records.distinct().withColumn(
        "record", parse_json_record("msg_value", schema)
    )
    is_valid = F.col("status") == OK
    columns_by_output = {
        typed: [*ARRIVAL_ORDER, "msg_key", "status", *schema.names],
        quarantine: [*records.columns, "status", "fault"],
    }
    flattened_df = parsed_df.select(*records.columns, "record.*")
    fan_out(
        flattened_df,
        step.number,
        {typed: is_valid, quarantine: ~is_valid},
        columns_by_output,
    )
