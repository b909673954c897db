"""Stream-stream joins of impressions with page views and actions."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.time import MINUTE_MS
from panewise.operators.sets import union_labelled
from panewise.plans.promotions.rules import ATTRIBUTION_WINDOW_MS, is_real_traffic
from panewise.plans.tables import MAX_SKEW_MS, read_table, stream_table
from panewise.sinks.outputs import KeyedOutput
from panewise.sources.logs import POSITION_COLUMNS
from panewise.streaming.joins import (
    JoinInput,
    IntervalJoinSpec,
    find_unmatched_rows,
    write_stream_joins,
)
from panewise.streaming.runs import Run
from panewise.streaming.steps import Step, append_steps

_MEMBER_JOIN_SPEC = IntervalJoinSpec("member_id", MINUTE_MS, MAX_SKEW_MS)
IMPRESSION_JOIN_SPEC = IntervalJoinSpec(
    "impression_id", ATTRIBUTION_WINDOW_MS, MAX_SKEW_MS
)
_TIME_COLUMNS = ("log_ms", "event_ms")

_OUTPUT_PARTITIONS = {"views": 8, "actions": 16}


def shared_input_two_joins(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Join non-test impressions separately to the member's views and actions within one minute.

    The two joins run concurrently, each with its own checkpoint and its own output keyed by
    member. ``gap_ms`` is the view or action time minus the impression time. In a backfill, only
    the last day goes through the state store, since no later row could match anything older.
    """
    run = run or Run.backfill(spark)
    build_input = partial(_build_join_input, run, data_dir, _MEMBER_JOIN_SPEC)
    impressions = build_input("impression_log", "impression_id", keep=is_real_traffic())
    left_inputs = {
        "views": build_input("page_view_log", "view_id AS other_id"),
        "actions": build_input(
            "action_log", "action_id AS other_id", keep="NOT kind <=> 'ping'"
        ),
    }
    outputs = {
        name: KeyedOutput(spark, run.path(name), partitions, key="member_id")
        for name, partitions in _OUTPUT_PARTITIONS.items()
    }
    joins = {outputs[name]: (left, impressions) for name, left in left_inputs.items()}
    columns = (
        "member_id",
        "right.impression_id",
        "left.other_id",
        _event_time_gap("left", "right"),
    )
    write_stream_joins(run, joins, _MEMBER_JOIN_SPEC, columns, settle_history=True)
    output_dfs = {name: output.read() for name, output in outputs.items()}
    return union_labelled(output_dfs, "output_name").drop("out_partition")


def impression_action_join(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Join impressions to their actions within 30 minutes, deduplicating redelivered records."""
    run = run or Run.backfill(spark)
    build_input = partial(_build_join_input, run, data_dir, IMPRESSION_JOIN_SPEC)
    impressions = build_input("impression_log", *POSITION_COLUMNS, "campaign")
    actions = build_input("action_log", *POSITION_COLUMNS, "action_id", "kind")
    output = run.output("pairs")
    write_stream_joins(
        run,
        {output: (impressions, actions)},
        replace(IMPRESSION_JOIN_SPEC, distinct=True),
        (
            "impression_id",
            "right.action_id",
            "left.campaign",
            "right.kind",
            _event_time_gap("right", "left"),
        ),
    )
    return output.read()


def impressions_without_action(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit impressions with no action within 30 minutes, once a match is no longer possible."""
    run = run or Run.backfill(spark)
    columns = ("impression_id", "member_id", "campaign", *_TIME_COLUMNS)
    impressions = stream_table(run, data_dir, "impression_log").select(*columns)
    actions = stream_table(run, data_dir, "action_log").select(
        "impression_id", *_TIME_COLUMNS
    )

    def find_unmatched_impressions(
        step: Step, impressions: DataFrame, actions: DataFrame
    ) -> DataFrame:
        return find_unmatched_rows(
            step, impressions, actions, IMPRESSION_JOIN_SPEC
        ).drop("log_ms")

    return append_steps(
        run, "unanswered", [impressions, actions], find_unmatched_impressions
    )


def _build_join_input(
    run: Run,
    data_dir: str,
    pairing: IntervalJoinSpec,
    log: str,
    *columns: str,
    keep: Column | str = "true",
) -> JoinInput:
    stream = (
        stream_table(run, data_dir, log)
        .filter(keep)
        .selectExpr(pairing.key, *_TIME_COLUMNS, *columns)
    )
    return JoinInput(
        stream, None if log in run.topics else read_table(run.spark, data_dir, log)
    )


def _event_time_gap(side: str, reference_side: str) -> Column:
    return (F.col(f"{side}.event_ms") - F.col(f"{reference_side}.event_ms")).alias(
        "gap_ms"
    )
