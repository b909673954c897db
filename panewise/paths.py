"""File operations for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM; fetching names individually takes three Py4J calls per entry.
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        return [
            path.rpartition("/")[2]
            for path in listing.mkString("\n").split("\n")
            if path
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def rename(self, target: "SharedPath") -> None:
        """Rename this path without overwriting. Raise ``OSError`` if the target exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self} to {target}")

    def new_draft(self) -> "OwnPath":
        """Return a unique staging path in this directory, prefixed so Spark readers ignore it."""
        return OwnPath(self._spark, f"{self._text}/_draft-{uuid.uuid4().hex}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def record(self, name: str, text: str) -> str:
        """Return the contents of a small file in this directory, writing ``text`` if missing."""
        if (self / name).exists():
            return (self / name).read_text()
        self.write_new(name, text)
        return text

    def write_new(self, name: str, text: str) -> "OwnPath":
        """Atomically create a small file in this directory, failing if it already exists."""
        staging_path = self.new_draft()
        stream = self._files.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return staging_path.publish(self / name)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)


class OwnPath(SharedPath):
    """A path this run created under a unique staging name. Only these paths can be deleted."""

    def publish(self, target: SharedPath) -> "OwnPath":
        """Rename this path to ``target`` and return the new path."""
        self.rename(target)
        return OwnPath(self._spark, str(target))

    def remove(self) -> None:
        self._files.delete(self._path, True)
