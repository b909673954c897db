"""Validate the click model, page importance and baselines against reference computations."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest

from panewise.operators import random_walk
from panewise.operators.baselines import learn_baselines, score_against_baselines
from panewise.operators.random_walk import ConvergenceError, stationary_distribution
from panewise.operators.rate_model import RateModel, log_loss
from panewise.plans.page_views import page_importance
from panewise.plans.promotions import click_probability_model
from panewise.sinks.outputs import Snapshot
from panewise.sources.logs import ARRIVAL_ORDER
from tests.comparing import assert_same_rows, records, rows_of


def first_records_by_id(data_dir: str, table: str, id_column: str) -> dict[int, dict]:
    rows = sorted(
        records(data_dir, table), key=lambda row: [row[name] for name in ARRIVAL_ORDER]
    )
    return {row[id_column]: row for row in reversed(rows)}


def test_click_model_is_fit_on_training_split_only(spark, data_dir, tmp_path):
    clicked_ids = {
        a["impression_id"]
        for a in records(data_dir, "action_log")
        if a["kind"] == "click"
    }
    features = {
        row_id: (row["campaign"], row["slot"])
        for row_id, row in first_records_by_id(
            data_dir, "impression_log", "impression_id"
        ).items()
        if not row["is_test"]
    }
    impressions = Counter(key for row_id, key in features.items() if row_id % 5)
    clicks = Counter(
        key for row_id, key in features.items() if row_id % 5 and row_id in clicked_ids
    )
    prior_rate = (clicks.total() + 0.5) / (impressions.total() + 1)
    expected = [
        (
            n,
            n % 5 == 0,
            n in clicked_ids,
            (clicks[key] + 20 * prior_rate) / (impressions[key] + 20),
        )
        for n, key in features.items()
    ]
    assert_same_rows(click_probability_model(spark, data_dir, str(tmp_path)), expected)

    losses = [
        -math.log(p if click else 1 - p)
        for _, held_out, click, p in expected
        if held_out
    ]
    assert_same_rows(
        Snapshot(spark, str(tmp_path / "evaluation")).read(),
        [(len(losses), statistics.fmean(losses) if losses else None)],
    )


def test_saved_model_approximates_true_rates_on_unseen_rows(spark, frame, tmp_path):
    rng = random.Random(0)
    rates = {"a": 0.02, "": 0.3, None: 0.8}

    def generate_sample():
        rows = [
            (k, rate, rng.random() < rate)
            for k, rate in rates.items()
            for _ in range(1_500)
        ]
        return frame(rows, "feature string, rate double, outcome boolean")

    RateModel(Snapshot(spark, str(tmp_path)), ["feature"]).train(
        generate_sample(), "outcome"
    )
    scored_df = RateModel(Snapshot(spark, str(tmp_path)), ["feature"]).score(
        generate_sample()
    )
    model_loss, oracle_loss = scored_df.agg(
        log_loss("outcome"), log_loss("outcome", "rate")
    ).first()
    assert model_loss < oracle_loss + 0.005


def solve_stationary_distribution(
    nodes: list[int], transitions: Counter, damping: float
) -> list[float]:
    """Compute the stationary distribution by solving the random walk's balance equations."""
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (source, target), count in transitions.items():
        weights[node_index[target], node_index[source]] = count
    transition_probs = damping * weights / np.maximum(weights.sum(axis=0), 1)
    ranks = np.linalg.solve(np.eye(len(nodes)) - transition_probs, np.ones(len(nodes)))
    return (ranks / ranks.sum()).tolist()


def test_page_importance(spark, data_dir):
    pages = {page["page_id"] for page in records(data_dir, "page_catalog")}
    views = first_records_by_id(data_dir, "page_view_log", "view_id")
    transitions = [
        (views[view["prev_view_id"]]["page_id"], view["page_id"])
        for view in views.values()
        if view["prev_view_id"] in views
    ]
    transitions = [edge for edge in transitions if pages.issuperset(edge)]
    inbound_counts = Counter(target for _, target in transitions)
    ranks = solve_stationary_distribution(list(pages), Counter(transitions), 0.85)
    expected = [(page, inbound_counts[page], rank) for page, rank in zip(pages, ranks)]
    assert_same_rows(page_importance(spark, data_dir), expected)


def run_random_walk(frame, nodes: list[int], transitions: Counter, **options):
    weighted_edges = [(*edge, count) for edge, count in transitions.items()]
    edges_df = frame(weighted_edges, "source int, target int, weight bigint")
    return stationary_distribution(frame(nodes, "node int"), edges_df, **options)


def test_salting_hot_node_edges_preserves_stationary_distribution(frame, as_if_large):
    nodes = list(range(12))
    transitions = Counter(
        {(2, 1): 1, (4, 4): 2, **{(1, target): target for target in range(1, 11)}}
    )
    ranks_df = run_random_walk(
        frame, nodes, transitions, follow_probability=0.3, tolerance=1e-6
    )
    expected = dict(zip(nodes, solve_stationary_distribution(nodes, transitions, 0.3)))
    assert dict(rows_of(ranks_df)) == pytest.approx(expected, abs=1e-6)


def test_random_walk_cleans_up_intermediate_iterations(frame, work_left):
    ranks_df = run_random_walk(
        frame, [1, 2], Counter({(1, 2): 1}), follow_probability=0.3, tolerance=1e-2
    )
    assert work_left() == ["walk-nodes", "walk-shares"]
    assert sum(dict(rows_of(ranks_df)).values()) == pytest.approx(1)


def test_random_walk_raises_if_it_does_not_converge(frame, monkeypatch):
    monkeypatch.setattr(random_walk, "_after_pass", lambda ranks_df, *_: ranks_df)
    monkeypatch.setattr(random_walk, "_stored", lambda ranks_df: (ranks_df, 1.0, 0.0))
    with pytest.raises(ConvergenceError):
        run_random_walk(frame, [1], Counter(), follow_probability=0.3, tolerance=0.1)


def test_baseline_score_keeps_precision_for_large_values_with_low_variance(frame):
    history = [2**31 - 1] * 29 + [2**31 - 2]
    df = frame(
        [*[("k", 0, n) for n in history], ("k", 1, 2**31 - 3)],
        "k string, day int, n int",
    )
    baselines_df = learn_baselines(df, "k", "day", "n")
    scored_df = score_against_baselines(
        df, baselines_df, "k", "day", "n", min_trained_on=10
    )
    expected = (-2 + 1 / 30) / statistics.pstdev(history)
    assert scored_df.filter("day = 1").first().score == pytest.approx(
        expected, rel=1e-12
    )
