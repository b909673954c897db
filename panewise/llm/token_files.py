"""Write and read a corpus on the executors as bit-packed token files in document order.

An output directory holds ``*.tokens`` files (see ``bit_packing``) and the Parquet table
``manifest``. Each task attempt uses unique file names, and the manifest lists only files from
committed attempts, so a failed or speculative task cannot corrupt the output.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panewise.llm import arrays
from panewise.llm.bit_packing import TokenFile, TokenFileWriter, bits_for
from panewise.llm.tokenizing import SLICE_BYTES, shared_encoder
from panewise.paths import SharedPath
from panewise.session import materialize

_FILE_STATS_FIELDS = ("first_doc_id", "last_doc_id", "n_documents", "n_tokens")
_FILE_SCHEMA = pa.schema(
    {"file": pa.string(), **dict.fromkeys(_FILE_STATS_FIELDS, pa.int64())}
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 26,
) -> None:
    """Tokenize ``text``, append ``end_id`` to each document and write the ids in ``doc_id`` order.

    ``output_dir`` must be accessible to both Spark and Arrow and must not already contain a
    manifest. A file is closed after the block that brings it to ``tokens_per_file`` or more.

    A null or empty text produces only the end id, and a document is never split across blocks.
    Null ids sort first; rows with duplicate ids are all written, in a deterministic order. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    output_path = SharedPath(spark, output_dir)
    if (output_path / "manifest").exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    output_path.make_folder()
    uri = _folder_uri(output_path)
    get_encoder = shared_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        blocks = (
            (batch["doc_id"][chunk], *get_encoder().encode(batch["text"][chunk]))
            for batch in batches
            for chunk in arrays.slice_by_bytes(batch["text"], SLICE_BYTES)
        )
        for first_block in blocks:
            name = f"{uuid.uuid4().hex}.tokens"
            with fs.open_output_stream(f"{path}/{name}") as file:
                writer = TokenFileWriter(file, bits_for(get_encoder().id_count))
                for block in chain([first_block], blocks):
                    writer.add_block(*block)
                    if writer.n_tokens >= tokens_per_file:
                        break
                doc_ids = writer.finish()
            entry = (
                name,
                doc_ids[0].as_py(),
                doc_ids[-1].as_py(),
                len(doc_ids),
                writer.n_tokens,
            )
            yield pa.record_batch([[value] for value in entry], _FILE_SCHEMA)

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    file_stats = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, from_arrow_schema(_FILE_SCHEMA))
        .withColumn("position", F.monotonically_increasing_id())
    )
    # This window is unpartitioned, but it only processes one row per file.
    preceding_files = Window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
    manifest = (
        materialize(file_stats, "token-files")
        .withColumn("start", start)
        .drop("position")
    )
    manifest.write.parquet(str(output_path / "manifest"))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the corpus),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    uri = _folder_uri(SharedPath(spark, input_dir))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                for doc_ids, starts, ids in TokenFile(file).blocks():
                    doc_tokens = arrays.binary_array(
                        ids, 4 * (starts - starts[0])
                    ).cast(pa.binary())
                    columns = [
                        doc_ids,
                        entry["start"] + starts[:-1],
                        np.diff(starts),
                        doc_tokens,
                    ]
                    yield pa.record_batch(columns, _DOCUMENT_SCHEMA)

    manifest = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    return partitioned_manifest.mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _folder_uri(path: SharedPath) -> str:
    return path.uri().rstrip("/")
