"""Test the corpus pipeline, running each stage on the previous output. All texts are synthetic."""

import random

import pytest

import corpus_pipeline
from panewise.session import materialize
from tests.comparing import rows_of

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def results_of(spark, corpus, frame, tmp_path, monkeypatch):
    """``results_of(documents, items)`` runs the pipeline and returns each stage's output."""

    def run_pipeline(documents, items) -> dict:
        results = {}

        def materialize_spy(df, name):
            return results.setdefault(name, materialize(df, name))

        monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
        corpus(documents, DOCUMENT_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        frame(items, "item_id bigint, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        assert corpus_pipeline.run(spark, str(tmp_path)) is results["packing"]
        return results

    return run_pipeline


def test_each_stage_filters_expected_rows_and_keeps_clean_documents(results_of):
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return " ".join(
            "".join(rng.choices(["ka", "lo", "mi", "tu"], k=5)) for _ in range(n_words)
        )

    shared_line = make_text(60)
    original = make_text(200)
    item = make_text(20)
    unique_line = make_text(30)
    texts = {
        1: f"{shared_line}\n{make_text(30)}",
        2: f"{unique_line}\n{shared_line}",
        3: original,
        4: original,
        5: f"{original} {make_text(3)}",
        6: f"{make_text(50)} {item}",
        7: f"{make_text(20_000)} {item}",
        8: "12345",
        9: None,
        10: "",
        None: make_text(40),
    }
    documents = [
        (n, text, "aa", "site", text and len(text) or 0) for n, text in texts.items()
    ]
    documents += [(11, make_text(40), None, None, None)] * 2
    results = results_of(documents, [(1, item)])

    ids_by_stage = [
        [doc_id for doc_id, in rows_of(df.select("doc_id"))] for df in results.values()
    ]
    assert ids_by_stage[:4] == [
        [None, 1, 2, 3, 4, 5, 6, 7, 11, 11],
        [None, 1, 2, 3, 5, 6, 7, 11, 11],
        [None, 1, 2, 3, 6, 7, 11],
        [None, 1, 2, 3, 7, 11],
    ]
    assert set(ids_by_stage[4]) == set(ids_by_stage[3])
    assert all(
        tuple(df.columns) == corpus_pipeline.COLUMNS for df in [*results.values()][:4]
    )
    updated_df = results["decontamination"].filter("doc_id IN (2, 11)").drop("text")
    assert rows_of(updated_df) == [
        (2, "aa", "site", len(unique_line)),
        (11, "aa", None, 439),
    ]


def test_keeps_only_first_occurrence_of_short_duplicate_line(spark, corpus):
    texts = ["one\nRead more", "Read more\ntwo", "Read more"]
    documents_df = corpus(
        [(n, text, "aa", "site", len(text)) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    result_df = corpus_pipeline.drop_repeated_lines(spark, documents_df, "")
    assert rows_of(result_df.select("doc_id", "text", "n_chars")) == [
        (0, texts[0], 13),
        (1, "two", 3),
    ]


def test_empty_input_runs_all_stages_and_cleans_up_intermediate_tables(
    results_of, work_left
):
    assert all(df.isEmpty() for df in results_of([], []).values())
    assert work_left() == sorted(name for name, _ in corpus_pipeline.STAGES)
