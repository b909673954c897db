"""Jobs for the device message log and its mirror in an external system."""

from panewise.plans.messages.mirror import (
    mirror_bag_diff,
    mirror_copy_delay,
    mirror_missing_pairs,
)
from panewise.plans.messages.relays import (
    hash_repartition_relay,
    log_compaction,
    prefix_messages,
)
from panewise.plans.messages.windows import (
    late_record_side_output,
    lateness_tradeoff,
    repeating_window_panes,
    timed_window_count,
    wall_clock_panes,
)

__all__ = [
    "hash_repartition_relay",
    "late_record_side_output",
    "lateness_tradeoff",
    "log_compaction",
    "mirror_bag_diff",
    "mirror_copy_delay",
    "mirror_missing_pairs",
    "prefix_messages",
    "repeating_window_panes",
    "timed_window_count",
    "wall_clock_panes",
]
