"""Data quality audits across the logs and tables."""

from panewise.plans.audits.delivery import replay_offsets, resend_audit, split_keys
from panewise.plans.audits.links import lookup_miss_audit
from panewise.plans.audits.logs import (
    approx_arrival_lag_quantiles,
    approx_hot_keys,
    log_partition_audit,
    tagged_union,
)

__all__ = [
    "approx_arrival_lag_quantiles",
    "approx_hot_keys",
    "log_partition_audit",
    "lookup_miss_audit",
    "replay_offsets",
    "resend_audit",
    "split_keys",
    "tagged_union",
]
