"""Jobs that maintain the member settings table from a CDC stream and join page views to it."""

from panewise.plans.settings.table import (
    setting_history_intervals,
    setting_member_counts,
    settings_bootstrap_merge,
    settings_changelog,
    settings_table_upsert,
)
from panewise.plans.settings.view_joins import (
    page_view_setting_names,
    page_view_settings_asof,
    page_view_settings_on_arrival,
    page_view_settings_strict,
    stale_setting_lookups,
    views_by_setting_daily,
)

__all__ = [
    "page_view_setting_names",
    "page_view_settings_asof",
    "page_view_settings_on_arrival",
    "page_view_settings_strict",
    "setting_history_intervals",
    "setting_member_counts",
    "settings_bootstrap_merge",
    "settings_changelog",
    "settings_table_upsert",
    "stale_setting_lookups",
    "views_by_setting_daily",
]
