import pytest
from pyspark.sql import functions as F

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "spans",
    "found",
    "lines",
    "votes",
    "rank",
    "kept",
    "n_words",
    "language",
)


@pytest.fixture
def corpus(frame):
    """``corpus(rows)`` builds a DataFrame from (id, text) pairs and adds conflicting columns."""

    def make_corpus(rows, schema="doc_id bigint, text string"):
        return frame(rows, schema).withColumns(
            {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        )

    return make_corpus
