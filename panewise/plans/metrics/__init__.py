"""Jobs for server metrics, reported as keyed integer readings."""

from panewise.plans.metrics.alerts import (
    metric_baseline_scores,
    running_high_marks,
    silent_key_alerts,
)
from panewise.plans.metrics.firings import (
    closed_window_sums,
    discarding_key_panes,
    early_firing_sum,
    keyed_window_panes,
)
from panewise.plans.metrics.totals import (
    custom_combiner_windows,
    global_running_totals,
    keyed_max_and_mean,
    keyed_window_stats,
    sliding_metric_means,
)

__all__ = [
    "closed_window_sums",
    "custom_combiner_windows",
    "discarding_key_panes",
    "early_firing_sum",
    "global_running_totals",
    "keyed_max_and_mean",
    "keyed_window_panes",
    "keyed_window_stats",
    "metric_baseline_scores",
    "running_high_marks",
    "silent_key_alerts",
    "sliding_metric_means",
]
