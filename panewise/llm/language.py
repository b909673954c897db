"""Language identification by Bayesian fusion of text, markup and URL signals.

    P(language | all)  ∝  P(text | language) · P(declared | language) · P(language | host)

The last two terms are estimated from the corpus by summing the text-only probabilities (votes).
Each host's prior is smoothed hierarchically: host towards domain, domain towards domain suffix, and
suffix towards the corpus. A row's own vote is excluded from its prior to avoid double counting.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.llm import arrays
from panewise.llm.frames import evaluate_once, cache_per_worker, stored, unpack_row
from panewise.llm.html_lines import declared_language, extract_page_lines, url_host
from panewise.llm.language_model import UNDETERMINED, LanguageModel
from panewise.llm.page_text import select_main_lines
from panewise.operators.layout import ensure_parallelism
from panewise.operators.lookup import lookup
from panewise.session import materialize

# A suffix is the top-level domain, or a country-code second-level domain such as "co.uk".
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"
_HOST_LEVEL_PATTERNS = {
    "suffix": rf"\.({_SUFFIX})",
    "domain": rf"(?<![^.])([^.]++\.{_SUFFIX})",
}

# Prior probability that a declared language is correct.
_DECLARED_ACCURACY_PRIOR = 0.9


def extract_language_features(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text``, ``declared`` and ``host`` columns."""

    @F.arrow_udf("string")
    def extract_visible_text(htmls: pa.Array) -> pa.Array:
        texts = (
            "\n".join(select_main_lines(extract_page_lines(html.as_py())))
            for html in htmls
        )
        return pa.array(texts, pa.string())

    features = {
        "text": extract_visible_text("html"),
        "declared": declared_language(F.col("html")),
        "host": url_host(F.col("url")),
    }
    return pages_df.withColumns(features).drop("html")


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    host: str | None = None,
    declared: str | None = None,
    keep: Sequence[str] = ("*",),
    smoothing: float = 10.0,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Predict each row's language from ``text`` and the optional ``host`` and ``declared`` columns.

    Returns the ``keep`` columns plus ``language``, ``confidence`` (its posterior probability),
    ``text_language`` (the text-only prediction) and ``accepted`` (the text has letters and a known
    language reaches ``min_confidence``). Each level of the host hierarchy has the same weight as
    its parent once it has ``smoothing`` rows.

    Null or empty hosts and declared languages are ignored. A text that is null or has no letters is
    classified from the other signals but not accepted. Long texts are not truncated, and ties go to
    the model's first language. Every row votes and is returned, including duplicates. Existing
    columns with the output names are replaced. Empty input produces empty output.
    """
    languages = F.lit(list(model.languages))
    scored_df = materialize(_score(df, model, host, declared, keep), "text-evidence")
    votes = F.array(
        *(F.sum(F.col("votes")[i]) for i in range(len(model.languages)))
    ).alias("votes")
    priors, confusion = _estimate_corpus_priors(
        scored_df, votes, len(model.languages), smoothing
    )
    fused_df = lookup(scored_df, _aggregate_host_votes(scored_df, votes), ["host"])

    # Reference each previous step only once, so a downstream filter cannot blow up the expression.
    zeros, ones = (F.array_repeat(F.lit(value), len(priors)) for value in (0.0, 1.0))
    probs = F.lit(priors)
    for level in (*_HOST_LEVEL_PATTERNS, "host"):
        counts = F.coalesce(f"{level}_votes", zeros)
        other_votes = F.zip_with(
            counts, "votes", lambda count, own: F.greatest(count, own) - own
        )
        probs = _normalize_weights(
            F.zip_with(other_votes, probs, lambda n, parent: n + smoothing * parent)
        )
    declared_likelihood = F.get(F.array(*map(F.lit, confusion)), "declared")
    for likelihood in (declared_likelihood, F.when(F.col("has_text"), F.col("votes"))):
        probs = F.zip_with(probs, F.coalesce(likelihood, ones), lambda a, b: a * b)
    fused_df = fused_df.withColumn("posterior", _normalize_weights(probs))

    def get_top_language(column: str) -> Column:
        return F.element_at(
            languages, F.array_position(column, F.array_max(column)).cast("int")
        )

    language = get_top_language("posterior")
    confidence = F.array_max("posterior")
    new_columns = {
        "language": language,
        "confidence": confidence,
        "text_language": get_top_language("votes"),
        "accepted": F.col("has_text")
        & (language != UNDETERMINED)
        & (confidence >= min_confidence),
    }
    return unpack_row(fused_df, new_columns)


def _score(
    df: DataFrame,
    model: LanguageModel,
    host: str | None,
    declared: str | None,
    keep: Sequence[str],
) -> DataFrame:
    """Compute each row's ``votes``: text likelihoods normalized to sum to one, or all zeros."""
    get_model = cache_per_worker(df.sparkSession, lambda: model)

    @F.arrow_udf("array<double>")
    def compute_text_votes(texts: pa.Array) -> pa.Array:
        log_probs = get_model().log_likelihoods(texts)
        odds = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        return arrays.list_array(
            odds / odds.sum(axis=1)[:, None] * log_probs.any(axis=1)[:, None]
        )

    def normalize_or_null(name: str | None) -> Column:
        return (
            F.nullif(F.lower(F.trim(name)), F.lit(""))
            if name
            else F.lit(None).cast("string")
        )

    # A declared language unknown to the model maps to index 0, ``UNDETERMINED``.
    language_code = F.split(normalize_or_null(declared), "[-_]")[0]
    position = F.array_position(
        F.lit([name.lower() for name in model.languages]), language_code
    )
    scored_df = ensure_parallelism(df).select(
        F.struct(*keep).alias("row"),
        normalize_or_null(host).alias("host"),
        (position - F.sign(position)).cast("int").alias("declared"),
        compute_text_votes("text").alias("votes"),
    )
    return scored_df.withColumn("has_text", F.array_max("votes") > 0)


def _estimate_corpus_priors(
    scored_df: DataFrame, votes: Column, num_langs: int, smoothing: float
) -> tuple[list[float], list[list[float]]]:
    """Estimate the language priors and P(declared | language), indexed as [declared][language]."""
    by_declared = dict(scored_df.groupBy("declared").agg(votes).collect())
    totals = np.sum([np.ones(num_langs), *by_declared.values()], axis=0)
    counts = np.array(
        [by_declared.get(index, [0.0] * num_langs) for index in range(num_langs)]
    )
    counts += smoothing * (
        _DECLARED_ACCURACY_PRIOR * np.eye(num_langs)
        + (1 - _DECLARED_ACCURACY_PRIOR) / num_langs
    )
    return (totals / totals.sum()).tolist(), (counts / counts.sum(axis=0)).tolist()


def _aggregate_host_votes(scored_df: DataFrame, votes: Column) -> DataFrame:
    """Return each host's vote totals at the host, domain and suffix levels."""
    hosts_df = stored(
        scored_df.dropna(subset="host").groupBy("host").agg(votes), "host-votes"
    )
    for level, pattern in _HOST_LEVEL_PATTERNS.items():
        hosts_df = hosts_df.withColumn(
            level, F.nullif(F.regexp_extract("host", pattern, 1), F.lit(""))
        )
    joined_df = hosts_df.withColumnRenamed("votes", "host_votes")
    for level in _HOST_LEVEL_PATTERNS:
        totals_df = hosts_df.groupBy(level).agg(votes.alias(f"{level}_votes"))
        joined_df = lookup(joined_df, totals_df, [level], probe=hosts_df)
    return stored(joined_df.drop(*_HOST_LEVEL_PATTERNS), "address-votes")


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        def divide_by(total: Column) -> Column:
            return F.transform(values, lambda value: value / total)

        return F.aggregate(
            values, F.lit(0.0), lambda total, value: total + value, divide_by
        )

    return evaluate_once(weights, normalize)
