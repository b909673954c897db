"""Queries that run the corpus operators with production settings on the tables in a directory.

Queries with large outputs report checksums so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.llm.decontamination import decontaminate
from panewise.llm.frames import text_or_empty
from panewise.llm.language import identify_languages, extract_language_features
from panewise.llm.language_model import train_language_model
from panewise.llm.line_runs import remove_repeated_lines
from panewise.llm.near_duplicates import similarity_classes
from panewise.llm.packing import balance_steps, pack_documents
from panewise.llm.page_text import extract_main_text
from panewise.llm.personal_data import find_personal_data, train_personal_data_model
from panewise.llm.pii_patterns import PATTERN_KINDS
from panewise.llm.repeats import remove_repeats
from panewise.llm.search import build_index, search
from panewise.llm.token_files import read_token_files, write_token_files
from panewise.llm.tokenizing import tokenizer_file
from panewise.session import new_work_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page (``page_id``) and document (``doc_id``).

    Pages have HTML and a URL. Documents have neither, so their source is used as the host.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = documents.select("doc_id", "text", F.col("source").alias("host"))
    return identify_languages(
        texts.unionByName(extract_language_features(pages), allowMissingColumns=True),
        train_language_model(documents),
        host="host",
        declared="declared",
        keep=["doc_id", "page_id", "host", "declared"],
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens and return each piece's position."""
    return packed_pieces(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents and list the pieces, each with a checksum and its sequence's tier and step."""
    sequences = pack_documents(documents, tokenizer_file("word_bpe_49k.json"), end_id=2)
    token_ids = F.substring("ids", 4 * F.col("offset") + 1, 4 * F.col("length"))
    pieces = sequences.select("sequence_id", "tier", "ids", F.inline("pieces"))
    return (
        pieces.withColumn("ids_crc32", F.crc32(token_ids))
        .join(balance_steps(sequences), "sequence_id")
        .select(
            *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
            *("sequence_id", "offset", "tier", "step", "slot"),
        )
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document. Counts and checksum cover only pattern matches."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(pattern_spans, lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_personal_data(documents, train_personal_data_model(documents)).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return counts and a checksum for each document.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, removed or not.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    n_words = F.aggregate(
        "repeated_word_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(documents, passage_words=51).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_words.alias("n_repeated_words"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select(
        "page_id", "url", "text", n_chars, "partner_path", "n_shared_lines"
    )


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, read them back and return counts and checksums."""
    documents = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_work_folder(spark, "tokens")
    write_token_files(
        documents, output_dir, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of every 50th document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    queries = documents.filter("doc_id % 50 = 0").select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search(build_index(documents), queries)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a checksum of the matched item ids."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return similarity_classes(read_corpus_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines in the documents, keeping the first occurrence."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).select(
        "doc_id",
        F.col("clean_text").alias("text"),
        F.col("n_lines").cast("long"),
        _array_size("removed_lines").alias("n_removed"),
        "removed_lines",
        "repeated_runs",
    )


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")
