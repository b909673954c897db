"""Page view enrichment from a key-value store, a remote service and lookup tables."""

import asyncio
from collections.abc import Callable
from functools import partial
from http import HTTPStatus

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.layout import ensure_parallelism
from panewise.operators.lookup import lookup, lookup_in_each
from panewise.operators.remote import (
    Response,
    ServiceClient,
    call_service,
    lookup_in_store,
)
from panewise.operators.sets import union_all
from panewise.paths import SharedPath
from panewise.plans.settings.view_joins import stream_views_with_settings
from panewise.plans.tables import SCHEMAS, read_table, stream_table, table_path
from panewise.sinks.outputs import fan_out
from panewise.sources.logs import POSITION_COLUMNS
from panewise.sources.stores import StoreClient, StoreConfig
from panewise.streaming.runs import Run


def store_lookup(
    spark: SparkSession,
    data_dir: str,
    store: StoreConfig | None = None,
    connect: Callable[[StoreConfig], StoreClient] | None = None,
) -> DataFrame:
    """Return each view's member ID and view ID with the member's stored display name, if any.

    ``store`` defaults to the member profiles table. The store is scanned and joined, unless
    ``connect`` provides a client for point lookups.
    """
    store = store or StoreConfig(
        SCHEMAS["member_profiles"],
        key="member_id",
        value="display_name",
        options={"path": table_path(data_dir, "member_profiles")},
    )
    views = read_table(spark, data_dir, "page_view_log")
    pairs = views.selectExpr("member_id AS key", "view_id AS value")
    return lookup_in_store(pairs, store, connect).selectExpr(
        "key AS member_id", "value.input AS input_value", "value.stored AS stored_value"
    )


class CatalogService:
    """An in-process stub of the page service, backed by the page catalog."""

    def __init__(self, catalog_uri: str):
        self._catalog_uri = catalog_uri
        self._pages: dict[int, tuple] = {}

    async def open(self) -> None:
        pages = pq.read_table(self._catalog_uri).to_pylist()
        self._pages = {
            page["page_id"]: (page["page_state"], page["title"]) for page in pages
        }

    async def call(self, request: int | None) -> Response:
        await asyncio.sleep(0)
        match self._pages.get(request):
            case None:
                return Response(HTTPStatus.NOT_FOUND)
            case ("live", title):
                return Response(HTTPStatus.OK, title)
            case ("retired", _):
                return Response(HTTPStatus.GONE)
            case ("offline", _):
                raise ConnectionError(f"Page {request} gives no answer")
        return Response(HTTPStatus.INTERNAL_SERVER_ERROR)

    async def close(self) -> None:
        self._pages = {}


def async_rest_enrich(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    client_factory: Callable[[], ServiceClient] | None = None,
    record_failures: bool = True,
) -> DataFrame:
    """Enrich each view with the response to an asynchronous page service request.

    Requests that get no response go to a side output with their log position and failure reason,
    or fail the job if ``record_failures`` is false. ``client_factory`` defaults to a stub backed
    by the page catalog.
    """
    run = run or Run.backfill(spark)
    catalog_path = SharedPath(spark, table_path(data_dir, "page_catalog"))
    client_factory = client_factory or partial(CatalogService, catalog_path.uri())
    completed_output = run.output("completed")
    failed_output = run.output("failed")
    has_failed = F.col("failure").isNotNull()

    def enrich_batch(views: DataFrame, batch_id: int) -> None:
        responses = call_service(
            ensure_parallelism(views),
            "page_id",
            client_factory,
            record_failures=record_failures,
        )
        fan_out(
            responses,
            batch_id,
            {completed_output: ~has_failed, failed_output: has_failed},
        )

    views = stream_table(run, data_dir, "page_view_log").select(
        *POSITION_COLUMNS, "view_id", "page_id"
    )
    run.each_batch(views, enrich_batch)
    outcome = F.when(has_failed, "failed").otherwise("completed")
    return union_all([completed_output.read(), failed_output.read()]).select(
        "view_id", "page_id", "status", "body", outcome.alias("outcome")
    )


def page_view_full_enrichment(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Enrich each view with the member's setting and segment, page section and lookup miss count.

    Lookup tables are reloaded for every micro-batch, so a live run picks up their changes.
    """
    run = run or Run.backfill(spark)
    output = run.output("enriched-views")
    match_flags = ("has_setting", "has_profile", "has_page")
    miss_count = sum(F.col(flag).isNull().cast("int") for flag in match_flags)

    def enrich_batch(views: DataFrame, settings: DataFrame, batch_id: int) -> None:
        settings = settings.filter("NOT is_delete")
        profiles = read_table(spark, data_dir, "member_profiles")
        catalog = read_table(spark, data_dir, "page_catalog")
        member_lookups = [
            settings.selectExpr("member_id", "setting_name", "true AS has_setting"),
            profiles.selectExpr("member_id", "segment", "true AS has_profile"),
        ]
        pages = catalog.selectExpr("page_id", "section", "true AS has_page")
        views_with_members = lookup_in_each(views, member_lookups, ["member_id"])
        enriched = lookup(views_with_members, pages, ["page_id"], probe=views)
        columns = (
            *views.columns,
            "setting_name",
            "segment",
            "section",
            miss_count.alias("misses"),
        )
        output.append(enriched.select(*columns), batch_id)

    stream_views_with_settings(
        run, data_dir, ["view_id", "member_id", "page_id"], enrich_batch
    )
    return output.read()
