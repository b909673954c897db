"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages on the same host with similar paths share a template, so their common lines are boilerplate.
Pairing and alignment use only line hashes. URLs are range-partitioned and sorted, so even a very
large host is distributed across tasks.
"""

from collections.abc import Collection

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from panewise.llm.alignment import common_subsequence
from panewise.llm.frames import (
    build_row_key,
    ranked,
    stored,
    materialize_with_metric,
    unpack_row,
)
from panewise.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    Line,
    extract_page_lines,
    url_host,
    url_path,
)
from panewise.operators.layout import ensure_parallelism
from panewise.operators.sets import union_all
from panewise.session import materialize

_LINES = pa.struct({"texts": pa.string(), "zones": pa.binary()})


def extract_main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Replace ``html`` with ``text``: the page's non-boilerplate lines, joined by newlines.

    A page's partner is the nearest URL before or after its ``url`` on the same host, whichever has
    the longer common path prefix. Any number of duplicates (pages containing all of its lines) are
    skipped. Lines in a longest common subsequence of the page and its partner are removed.
    ``partner_path`` and ``n_shared_lines`` record the partner and the number of shared lines.

    Diffing alone keeps adverts and comments, which vary between pages, and drops content that two
    articles share. With ``trust_markup``, the page's HTML markup is used to correct both errors
    (see ``select_main_lines``).

    Null or empty ``html`` produces empty text, and long pages are not truncated. A page has no
    partner if its ``url`` is null or invalid, or if it is the only page on its host. Pages with the
    same host and path are never paired, and duplicate rows get identical results; ``page_id`` may
    be null. Existing columns with the output names are overwritten and all others are preserved.
    Empty input returns no rows.
    """

    @F.arrow_udf(from_arrow_type(_LINES))
    def parse_html(htmls: pa.Array) -> pa.Array:
        def serialize_lines(lines: list[Line]) -> tuple[str, bytes]:
            texts = (
                "" if trust_markup and zone == FURNITURE else text
                for text, zone in lines
            )
            return "\n".join(texts), bytes(line.zone for line in lines)

        return pa.array(
            (serialize_lines(extract_page_lines(html.as_py())) for html in htmls),
            _LINES,
        )

    @F.arrow_udf("string")
    def assemble_text(parsed: pa.Array, shared: pa.Array) -> pa.Array:
        def join_lines(page: dict, shared_indices: set[int]) -> str:
            lines = list(map(Line, page["texts"].split("\n"), page["zones"]))
            if trust_markup:
                return "\n".join(select_main_lines(lines, shared_indices))
            return "\n".join(
                line.text
                for index, line in enumerate(lines)
                if index not in shared_indices
            )

        texts = (
            join_lines(page.as_py(), set(indices.as_py() or ()))
            for page, indices in zip(parsed, shared)
        )
        return pa.array(texts, pa.string())

    page_key = build_row_key("page_id", "url", "html").alias("page")
    passthrough = F.struct(
        *(pages[f"`{name}`"] for name in pages.columns if name != "html")
    )
    pages = ensure_parallelism(pages)
    diffs = _find_shared_lines(pages.select(page_key, "url", "html"))
    rows = pages.select(
        page_key, passthrough.alias("row"), parse_html("html").alias("lines")
    )
    output_columns = {
        "text": assemble_text("lines", "shared"),
        "partner_path": F.col("partner_path"),
        "n_shared_lines": F.size(F.coalesce("shared", F.array())),
    }
    return unpack_row(
        rows.join(diffs.hint("shuffle_hash"), "page", "left"), output_columns
    )


def select_main_lines(
    lines: list[Line], shared_indices: Collection[int] = ()
) -> list[str]:
    """Return a page's main content lines, dropping those at ``shared_indices``.

    Lines marked as boilerplate (``FURNITURE``) are always dropped, and lines in an ``article``
    element are always kept. If article lines make up at least half of the remaining characters,
    only those lines are returned.
    """
    remaining = [
        line
        for index, line in enumerate(lines)
        if line.zone == ARTICLE
        or line.zone != FURNITURE
        and index not in shared_indices
    ]
    article_texts = [line.text for line in remaining if line.zone == ARTICLE]
    all_texts = [line.text for line in remaining]
    return (
        article_texts
        if 2 * sum(map(len, article_texts)) >= sum(map(len, all_texts))
        else all_texts
    )


def _find_shared_lines(pages: DataFrame) -> DataFrame:
    """Return ``page``, ``partner_path`` and ``shared`` line indices for pages with a partner."""

    @F.arrow_udf("array<long>")
    def hash_lines(htmls: pa.Array) -> pa.Array:
        parsed = (extract_page_lines(html.as_py()) for html in htmls)
        hashes = (
            [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
            for lines in parsed
        )
        return pa.array(hashes, pa.list_(pa.int64()))

    @F.arrow_udf("array<int>")
    def align_lines(page_hashes: pa.Array, partner_hashes: pa.Array) -> pa.Array:
        indices = map(
            common_subsequence, page_hashes.to_pylist(), partner_hashes.to_pylist()
        )
        return pa.array(indices, pa.list_(pa.int32()))

    url = F.col("url")
    hashed_pages = pages.select(
        "page",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        hash_lines("html").alias("hashes"),
    )
    hashed_pages = materialize(hashed_pages, "outlines").where(
        "host IS NOT NULL AND size(hashes) > 0"
    )

    urls = hashed_pages.groupBy("host", "path").agg(F.min("hashes").alias("hashes"))
    urls = ranked(urls, "host", "path")
    pending = _with_duplicate_rank_range(hashed_pages, urls)
    results = []
    while True:
        nearest = _find_nearest_neighbours(
            pending, urls, reach=1 << len(results)
        ).select(
            "page",
            "partner_path",
            align_lines("hashes", "partner_hashes").alias("shared"),
            F.when(F.col("is_copy"), F.struct(*pending.columns)).alias("unsettled"),
        )
        nearest, n_pending = materialize_with_metric(
            nearest, "differences", F.count("unsettled")
        )
        results.append(nearest.where("unsettled IS NULL").drop("unsettled"))
        if not n_pending:
            return union_all(results)
        pending = nearest.where("unsettled IS NOT NULL").select("unsettled.*")


def _with_duplicate_rank_range(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Add the ``first`` and ``last`` rank of the adjacent URLs with the same content as each page.

    The neighbour search starts outside this range to avoid comparing identical pages.
    """
    previous = urls.select("host", "hashes", (F.col("rank") + 1).alias("rank"))
    duplicates = urls.join(previous, previous.columns).select(
        F.col("rank").alias("place")
    )
    duplicates = ranked(duplicates, "place").selectExpr(
        "place - rank AS run", "place AS rank"
    )
    bounds = duplicates.groupBy("run").agg(
        (F.min("rank") - 1).alias("low"), F.max("rank").alias("high")
    )
    bounds = stored(bounds, "equal-addresses")
    members = duplicates.join(bounds, "run").unionByName(
        bounds.withColumn("rank", F.col("low"))
    )
    url_ranges = urls.withColumnRenamed("hashes", "listed").join(
        members, "rank", "left"
    )

    def get_bound(name: str) -> Column:
        return F.coalesce(
            F.when(F.col("hashes") == F.col("listed"), F.col(name)), "rank"
        )

    joined = pages.join(url_ranges, ["host", "path"])
    return joined.select(
        *pages.columns, get_bound("low").alias("first"), get_bound("high").alias("last")
    )


def _find_nearest_neighbours(
    pages: DataFrame, urls: DataFrame, reach: int
) -> DataFrame:
    """Join each page to its partner within ``reach`` URLs on either side, if one exists.

    A duplicate at the edge of the search range is flagged ``is_copy`` and acts as a placeholder
    for the URLs beyond it.
    """
    neighbour_ranks = F.array(
        F.col("first") - F.col("step"), F.col("last") + F.col("step")
    )
    partners = urls.withColumnsRenamed(
        {"path": "partner_path", "hashes": "partner_hashes"}
    )
    n_matched = F.aggregate(
        "partner_hashes",
        F.lit(0),
        lambda count, line_hash: count
        + F.get("hashes", count).eqNullSafe(line_hash).cast("int"),
    )
    path_chars = F.split("path", ""), F.split("partner_path", "")
    char_matches = F.zip_with(*path_chars, lambda left, right: left.eqNullSafe(right))
    distance = (-F.array_position(char_matches, False)).alias("distance")
    candidate = F.struct(distance, "step", "partner_path", "partner_hashes", "is_copy")
    return (
        pages.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(reach))))
        .withColumn("rank", F.explode(neighbour_ranks))
        .join(partners, ["host", "rank"])
        .withColumn("is_copy", n_matched == F.size("hashes"))
        .where(~F.col("is_copy") | (F.col("step") == reach))
        .groupBy(*pages.columns)
        .agg(F.min(candidate).alias("nearest"))
        .select(*pages.columns, "nearest.*")
    )
