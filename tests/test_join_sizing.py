"""Validate the join sizing jobs against the actual impression-action join."""

from panewise.functions.time import HOUR_MS
from panewise.plans.promotions import (
    impression_action_join,
    join_bound_tradeoff,
    join_state_forecast,
)
from panewise.plans.promotions.rules import ATTRIBUTION_WINDOW_MS
from panewise.streaming.runs import Run
from tests.comparing import records
from tests.landing import append_file

JOIN_SIDES = {"impression_log": "left", "action_log": "right"}


def test_estimates_match_actual_join_output_and_state_size(spark, sample_dir, tmp_path):
    logs = {log: records(sample_dir, log) for log in JOIN_SIDES}
    arrival_times = sorted(row["log_ms"] for row in logs["impression_log"])
    hour_ms = arrival_times[len(arrival_times) * 2 // 3] // HOUR_MS * HOUR_MS
    for action in logs["action_log"]:
        action["action_id"] = action["log_offset"] * 100 + action["log_partition"]
    for log, rows in logs.items():
        append_file(
            tmp_path,
            log,
            [row for row in rows + rows[::9] if row["log_ms"] < hour_ms + HOUR_MS],
        )
    # Spark only applies a batch's watermark in the next batch.
    append_file(tmp_path, "action_log", [])

    run = Run(spark, f"{tmp_path}/job", files_per_batch=1)
    joined_df = impression_action_join(spark, str(tmp_path), run)
    tradeoff = join_bound_tradeoff(
        spark, str(tmp_path), [ATTRIBUTION_WINDOW_MS]
    ).first()
    assert tradeoff.paired == joined_df.select("action_id").distinct().count()

    forecast_df = join_state_forecast(spark, sample_dir).filter(f"hour_ms = {hour_ms}")
    state_reader = spark.read.format("statestore").option(
        "path", run.checkpoint("pairs")
    )
    state_counts = {
        log: state_reader.load(joinSide=side).count()
        for log, side in JOIN_SIDES.items()
    }
    assert dict(forecast_df.select("log_name", "held").collect()) == state_counts
