"""Page view pipelines, from raw ingestion to traffic metrics."""

from panewise.plans.page_views.enrichment import (
    async_rest_enrich,
    page_view_full_enrichment,
    store_lookup,
)
from panewise.plans.page_views.fields import (
    event_time_assignment,
    experiment_exposures,
    query_string_params,
    record_expressions,
)
from panewise.plans.page_views.hourly_counts import hourly_counts_daily_merge
from panewise.plans.page_views.ingest import (
    dedup_page_views,
    keyed_log_decode,
    page_view_archive,
    page_view_forward_task,
    typed_log_ingest,
)
from panewise.plans.page_views.journeys import (
    member_sessions,
    page_importance,
    view_chain_origins,
)
from panewise.plans.page_views.topics import (
    nested_topic_round_trip,
    topic_field_census,
    topic_to_daily_report,
)
from panewise.plans.page_views.traffic import (
    approx_load_percentiles,
    approx_unique_members,
    load_time_combiner_panes,
    segment_views_hourly,
    top_pages_hourly,
)

__all__ = [
    "approx_load_percentiles",
    "approx_unique_members",
    "async_rest_enrich",
    "dedup_page_views",
    "event_time_assignment",
    "experiment_exposures",
    "hourly_counts_daily_merge",
    "keyed_log_decode",
    "load_time_combiner_panes",
    "member_sessions",
    "nested_topic_round_trip",
    "page_importance",
    "page_view_archive",
    "page_view_forward_task",
    "page_view_full_enrichment",
    "query_string_params",
    "record_expressions",
    "segment_views_hourly",
    "store_lookup",
    "top_pages_hourly",
    "topic_field_census",
    "topic_to_daily_report",
    "typed_log_ingest",
    "view_chain_origins",
]
