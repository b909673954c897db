"""Test language identification on held-out text and the influence of each feature type."""

import numpy as np
import pyarrow as pa
import pytest

from panewise.llm.language import identify_languages, extract_language_features
from panewise.llm.language_model import train_language_model
from panewise.llm.queries import language_verdicts, read_corpus_table
from tests.comparing import records, rows_of
from tests.llm.texts import EDGE_CASE_ROWS

# Two synthetic languages, and a word that is equally common in both.
FIRST = "kala mika tolu"
SECOND = "brzy szczy grzb"
EITHER = "ono"


@pytest.fixture
def model(corpus):
    rows = [
        (1, f"{FIRST} {EITHER}", "aa"),
        (2, f"{SECOND[1:]} {EITHER}", "bb"),
        (3, "x", None),
    ]
    return train_language_model(corpus(rows, "doc_id bigint, text string, lang string"))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    train_df = read_corpus_table(spark, sample_dir, "documents").where("doc_id % 2 = 0")
    classifier = train_language_model(train_df, texts_per_language=40)
    documents = records(sample_dir, "documents")
    held_out = [row for row in documents if row["doc_id"] % 2 and row["n_chars"] >= 100]
    predictions = classifier.log_likelihoods(
        pa.array([row["text"] for row in held_out])
    ).argmax(axis=1)
    assert (
        np.mean(
            [
                classifier.languages[i] == r["lang"]
                for i, r in zip(predictions, held_out)
            ]
        )
        > 0.97
    )


def test_markup_and_host_resolve_ambiguous_text(corpus, model, any_size):
    known_pages = [("x.big.one", FIRST)] * 60 + [("x.odd.one", SECOND)] * 20
    known_pages += [("x.big.two", SECOND)] * 30 + [("y.odd.one", FIRST)] * 12
    cases = [
        ("new.new.two", EITHER, "bb"),
        ("new.new.one", EITHER, "aa"),
        ("x.odd.one", EITHER, "bb"),
        ("y.odd.one", EITHER, "aa"),
        ("new.odd.one", EITHER, "bb"),
        ("other.other.one", f"<html lang='BB-x'>{EITHER}", "bb"),
        ("x.big.one", f"<html lang=aa>{SECOND}", "bb"),
        ("x.big.one", "Совсем другой язык", "und"),
    ]
    pages = [(None, f"http://{host}/", page) for host, page in known_pages]
    pages += [
        (page_id, f"http://{host}/", page)
        for page_id, (host, page, _) in enumerate(cases)
    ]
    features_df = extract_language_features(
        corpus(pages, "page_id bigint, url string, html string")
    )
    result_df = identify_languages(features_df, model, "host", "declared").dropna(
        subset="page_id"
    )
    expected = [
        (page_id, case[2], case[2] != "und") for page_id, case in enumerate(cases)
    ]
    assert rows_of(result_df.select("page_id", "language", "accepted")) == expected


def test_classifies_all_edge_case_rows_and_rejects_text_without_letters(corpus, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 ?"), (2, f"{FIRST} " * 50_000)]
    result_df = identify_languages(corpus(rows), model).where(
        "votes = 'votes' AND confidence > 0"
    )
    actual = rows_of(result_df.select("doc_id", "text", "accepted"))
    assert actual == rows_of((*row, row[0] == 2) for row in rows)


def test_filter_on_accepted_does_not_inflate_query_plan(corpus, model, capsys):
    identify_languages(corpus([(1, FIRST)]), model).where("accepted").explain()
    assert capsys.readouterr().out.count("zip_with") < 100


def test_predictions_match_declared_language_on_sample_data(spark, sample_dir):
    result_pdf = language_verdicts(spark, sample_dir).toPandas()
    pages_pdf = result_pdf[result_pdf.page_id.notna()]
    assert result_pdf.doc_id.count() == len(records(sample_dir, "documents"))
    assert len(pages_pdf) == len(records(sample_dir, "pages"))
    assert (pages_pdf.language == pages_pdf.declared).mean() > 0.97
