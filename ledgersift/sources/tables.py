"""Batch and streaming readers for the Parquet source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift.filesystem import StoragePath
from ledgersift.runtime import concurrently
from ledgersift.sources.codebook import CodeBook
from ledgersift.sources.schemas import SCHEMAS, validate_schema


class SourceTables:
    """Reads ``<folder>/<name>.parquet``, a file or a directory, with its declared schema.

    ``paths`` overrides the location of individual tables, such as a migration wave's mapping table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._paths = dict(paths or {})

    def path(self, name: str) -> str:
        return self._paths.get(name, f"{self.folder}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def codes(self) -> CodeBook:
        return CodeBook(self["code_lookup"])

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream that picks up each new file."""
        return read_parquet_stream(self.spark, self.path(name), SCHEMAS[name])

    def check(self, *names: str) -> None:
        """Raise if a table's files do not match its declared schema.

        A plain read returns nulls for a missing column, so jobs validate before they publish.
        """
        concurrently(self.spark, *(partial(self._check, name) for name in names))

    def _check(self, name: str) -> None:
        actual_schema = self.spark.read.parquet(self.path(name)).schema
        validate_schema(
            f"table {name}", actual_schema, StructType.fromDDL(SCHEMAS[name])
        )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int = 256 * 1024**3
) -> DataFrame:
    """Stream the Parquet files at ``path`` in micro-batches of up to ``max_batch_bytes``."""
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(path)
    # The file stream source accepts a single file only as a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    # By default Spark would skip a new file whose modification time is more than a week old.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")
