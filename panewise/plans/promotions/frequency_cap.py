"""Frequency capping of impressions per member and campaign."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.time import DAY_MS
from panewise.plans.settings.table import stream_settings_changes, open_settings_table
from panewise.plans.tables import stream_table
from panewise.sources.logs import POSITION_COLUMNS
from panewise.streaming.joins import lookup_rows
from panewise.streaming.keyed_logic import KeyedLogic, SideTable, State, process_keyed
from panewise.streaming.runs import Run
from panewise.streaming.steps import Step, run_in_steps


@dataclass(frozen=True)
class FrequencyCap:
    """Admit at most ``limit`` impressions per member and campaign in a rolling ``period_ms``.

    ``quiet_limit`` applies to members whose setting starts with ``quiet_``. Guests (null
    ``member_id``) are not capped.
    """

    limit: int = 3
    quiet_limit: int = 1
    period_ms: int = DAY_MS

    emits = "recent int, admitted boolean"

    def key(self) -> Column:
        return F.when(F.col("member_id").isNotNull(), F.struct("member_id", "campaign"))

    def process(
        self, record: Mapping[str, Any], state: State
    ) -> Iterator[tuple[int, bool]]:
        setting = record["settings"] and record["settings"]["setting_name"]
        limit = (
            self.quiet_limit if setting and setting.startswith("quiet_") else self.limit
        )
        recent_timestamps = [
            ts for ts in state.read([]) if record["log_ms"] - ts < self.period_ms
        ]
        if is_admitted := len(recent_timestamps) < limit:
            state.write([*recent_timestamps, record["log_ms"]])
        yield len(recent_timestamps), is_admitted


def impression_frequency_cap(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    logic: KeyedLogic = FrequencyCap(),
    tables: Mapping[str, SideTable] | None = None,
) -> DataFrame:
    """Return each impression with the decision from ``logic``, by default a daily frequency cap.

    ``logic`` receives the member's current ``settings`` and matching rows of any extra ``tables``.
    """
    run = run or Run.backfill(spark)
    settings = open_settings_table(spark, run.folder)
    changes = stream_settings_changes(run, data_dir)
    output = run.output("decisions")

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        active_settings = lookup_rows(settings, changes, batch_df).filter(
            "NOT is_delete"
        )
        side_tables = {
            "settings": SideTable(
                active_settings.select("member_id", "setting_name"), ["member_id"]
            )
        }
        decisions = process_keyed(
            step, batch_df.distinct(), logic, side_tables | dict(tables or {})
        )
        output.append(decisions, step.number)

    impressions = stream_table(run, data_dir, "impression_log").select(
        "log_ms", *POSITION_COLUMNS, "impression_id", "member_id", "campaign"
    )
    if (settings_feed := run.lead_with(changes, settings.feed, "feed")) is not None:
        run_in_steps(run, [impressions], process_batch, beside=settings_feed)
    return output.read().drop("log_ms")
