"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return exactly the columns of
the documents table, and all accept empty input. IDs may be null or duplicated at every stage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.llm.decontamination import decontaminate
from panewise.llm.frames import build_row_key, stored, unpack_row, join_results
from panewise.llm.language import identify_languages
from panewise.llm.language_model import train_language_model
from panewise.llm.line_runs import remove_repeated_lines
from panewise.llm.near_duplicates import drop_near_duplicates
from panewise.llm.queries import packed_pieces, read_corpus_table
from panewise.session import WorkTables, materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents with no accepted prediction.

    The model is trained on the documents' existing labels, so null labels are filled in and a fully
    unlabeled table yields no rows. ``source`` is used as the host. Null texts, empty texts and
    texts without letters are dropped.
    """
    docs = docs.select(*COLUMNS)
    key = build_row_key("doc_id", "text", "source")
    model = train_language_model(docs)
    scored = identify_languages(
        docs.withColumn("key", key), model, host="source", keep=["key"]
    )
    languages = stored(
        scored.filter("accepted").select("key", "language").distinct(), "languages"
    )
    accepted_docs = join_results(docs, key, languages, "key").dropna(subset="language")
    return unpack_row(accepted_docs, {"lang": F.col("language")})


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    Null and empty texts pass through unchanged. Identical rows are not deduplicated against each
    other.
    """
    cleaned = remove_repeated_lines(docs.select(*COLUMNS))
    became_blank = (F.size("removed_lines") > 0) & ~F.col("clean_text").rlike(r"\S")
    return _replace_text(cleaned.filter(~became_blank), F.col("clean_text"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first document in each group of exact and near duplicates.

    Null and empty texts form one group.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove long benchmark passages from the rest.

    Null and empty texts pass through unchanged. Duplicate rows are evaluated independently.
    """
    scanned = decontaminate(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _replace_text(scanned.filter("NOT contaminated"), F.col("clean_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the pieces of each sequence.

    A null or empty text is encoded as a single end token.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is materialized for the next stage and retained. Its intermediate tables
    are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with WorkTables() as work_tables:
            result = stage(spark, docs, sf_dir)
        docs = materialize(result, name)
        work_tables.remove()
    return docs


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    updates = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.withColumns(updates).select(*COLUMNS)
