"""A sink that writes one text file per row."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from panewise.functions.columns import ColumnOrName, as_column
from panewise.paths import SharedPath


def write_text_files(
    df: DataFrame, path: str, name: ColumnOrName, body: ColumnOrName
) -> None:
    """Write each non-null ``body`` verbatim as UTF-8 to its own file under ``path``.

    Spark's text writer generates its own file names and appends line separators, so the executors
    write these files directly. Each file is moved into place once complete: a job watching the
    directory never sees a partial file, and a retried task skips existing files. The directory
    must be on a file system that PyArrow supports; HDFS requires ``libhdfs``.
    """
    temp_dir = SharedPath(df.sparkSession, f"{path}/_drafts")
    temp_dir.make_folder()
    output_uri = SharedPath(df.sparkSession, path).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(output_uri)
        temp_path = f"{root}/_drafts/{uuid.uuid4().hex}"
        for batch in batches:
            for file_name, content in zip(batch["name"].to_pylist(), batch["body"]):
                if not file_name or "/" in file_name or file_name[0] in "._":
                    raise ValueError(f"Not a plain file name: {file_name!r}")
                target = f"{root}/{file_name}"
                if fs.get_file_info(target).type == pyarrow.fs.FileType.NotFound:
                    with fs.open_output_stream(temp_path, compression=None) as stream:
                        stream.write(content.as_buffer())
                    fs.move(temp_path, target)
            yield batch.select(["name"])

    files_df = df.select(as_column(name).alias("name"), as_column(body).alias("body"))
    written_df = files_df.filter("body IS NOT NULL").mapInArrow(
        write_partition, "name string"
    )
    written_df.write.format("noop").mode("append").save()
