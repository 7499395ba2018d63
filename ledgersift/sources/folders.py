"""Write DataFrames to plain directories that any program can read, with staged overwrites.

Nothing is ever deleted. New files are written under ``_staging`` and renamed into place when they
are complete, and the files they replace are archived under ``_superseded``. Spark and most other
readers ignore directories whose names start with an underscore.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.filesystem import StoragePath

STAGING, SUPERSEDED = "_staging", "_superseded"
SUCCESS_MARKER = "_SUCCESS"


@dataclass
class WriteResult:
    """The result of a write: its row count, observed metrics and a reader for the output."""

    scan: Callable[[], DataFrame]
    count: int
    measures: Mapping[str, object]

    @property
    def rows(self) -> DataFrame:
        """The written rows, read from their current location."""
        return self.scan()


@dataclass(frozen=True)
class StorageFormat:
    """A table's file format, partition columns and reader/writer options."""

    format: str = "parquet"
    partition_by: str | list[str] | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, rows: DataFrame, path: str, **metrics: Column) -> WriteResult:
        """Write ``rows`` to a new directory at ``path``, observing ``metrics`` during the write."""
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        writer = rows.observe(
            observation, F.count("*").alias("rows"), *metric_cols
        ).write
        writer.save(path, self.format, partitionBy=self.partition_by, **self.options)
        metric_values = observation.get
        scan = partial(self.read, rows.sparkSession, rows.schema, path)
        return WriteResult(scan, metric_values["rows"], metric_values)

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        path: str,
        subdirs: list[str] | None = None,
    ) -> DataFrame:
        """Read ``path``, or only the ``subdirs`` below it, given as full paths."""
        paths = [path] if subdirs is None else subdirs
        rows = spark.read.load(
            paths, self.format, schema, basePath=path, **self.options
        )
        return rows.select(schema.names)


PARQUET = StorageFormat()
JSON_RECORDS = StorageFormat("json", options={"ignoreNullFields": "false"})


class StagedOverwrite:
    """A pending overwrite of ``path``, staged immediately but not visible until :meth:`show`.

    Raises FileExistsError unless the directory is missing, empty or holds a previous output.
    """

    def __init__(self, path: str, rows: DataFrame, storage: StorageFormat = PARQUET):
        self._folder = StoragePath(rows.sparkSession, path)
        if not (self._folder / SUCCESS_MARKER).exists() and self._folder.names():
            raise FileExistsError(f"{path} holds files that are not an earlier output")
        unique_name = f"{self._folder.name}-{uuid.uuid4().hex}"
        self._staged = self._folder.parent / STAGING / unique_name
        self._archive = self._folder.parent / SUPERSEDED / unique_name
        self._final_scan = partial(
            storage.read, rows.sparkSession, rows.schema, self._folder.uri
        )
        self.load = storage.write(rows, self._staged.uri)

    def withdraw(self) -> None:
        """Archive the target directory, if it exists."""
        if self._folder.exists():
            self._folder.move_to(self._archive)

    def show(self) -> WriteResult:
        """Move the staged data into place. The swap is not atomic: readers briefly see no data."""
        self.withdraw()
        self._staged.move_to(self._folder)
        self.load.scan = self._final_scan
        return self.load
