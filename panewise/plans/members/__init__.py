"""Member profile and activity jobs."""

from panewise.plans.members.activity import member_cogroup
from panewise.plans.members.profiles import (
    member_label_function,
    merged_account_roots,
    profile_pref_entries,
    remote_table_snapshot,
)

__all__ = [
    "member_cogroup",
    "member_label_function",
    "merged_account_roots",
    "profile_pref_entries",
    "remote_table_snapshot",
]
