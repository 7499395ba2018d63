"""Minimal wrapper around the Hadoop FileSystem API, using Spark's Hadoop configuration."""

from __future__ import annotations

import uuid
from copy import copy

from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A file or directory path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        child = copy(self)
        child.uri, child._path = f"{self.uri}/{name}", self._path.suffix(f"/{name}")
        return child

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> StoragePath:
        return StoragePath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def encoded_path(self) -> str:
        """The URL-encoded absolute path, as it appears in file URLs reported by Spark."""
        return self._fs.makeQualified(self._path).toUri().getRawPath().rstrip("/")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def create_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on JVM exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_listing(self, df: DataFrame) -> None:
        """Write the input file URLs of ``df`` to this new file without collecting them to Python."""
        jvm = self._spark._jvm
        input_files = getattr(jvm, "scala.Predef").genericWrapArray(
            df._jdf.inputFiles()
        )
        urls = getattr(jvm, "scala.jdk.javaapi.CollectionConverters").asJavaCollection(
            input_files
        )
        stream = self._fs.create(self._path, False)
        try:
            getattr(jvm, "org.apache.commons.io.IOUtils").writeLines(
                urls, "\n", stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically via a rename. This does not lock out concurrent writers."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)
