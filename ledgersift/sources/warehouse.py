"""Output tables with atomic multi-table commits and a log of completed steps.

A table is a plain directory, ``<root>/<table>/[<partition>/]load=<n>``, which holds exactly its
current rows for any reader. A job writes to a staging area, creates a commit marker that lists the
directories to rename, and then renames them. If it fails before the marker is written, nothing has
changed; if it fails afterwards, the next job to open the warehouse completes the renames. Replaced
directories are archived, not deleted. Only one job may write to a warehouse at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift.filesystem import StoragePath
from ledgersift.runtime import create_scratch_dir
from ledgersift.sources.folders import (
    PARQUET,
    STAGING,
    SUPERSEDED,
    WriteResult,
    StorageFormat,
)
from ledgersift.sources.schemas import validate_schema

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _TableState:
    schema: dict
    storage: StorageFormat
    supersedes_opening: bool


class Warehouse:
    """The output tables under ``root``. ``version`` is the number of commits so far.

    ``initial_data`` supplies each table's contents before the first commit, so that appending to a
    large existing table does not require copying it. Use ``read_only`` while another job is
    writing: it does not recover a partially applied commit and refuses to read from one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial_data: Mapping[str, Callable[[], DataFrame]] | None = None,
        read_only: bool = False,
    ):
        self.spark = spark
        self._read_only = read_only
        self._half_made = False
        self.root = str(root).rstrip("/")
        self._opening, self._root = initial_data or {}, StoragePath(spark, self.root)
        self.recover()

    def recover(self) -> None:
        """Load the latest commit, and complete it if its job was interrupted."""
        markers = (
            name for name in (self._root / "_commits").names() if name.endswith(".json")
        )
        version = max((int(name.removesuffix(".json")) for name in markers), default=0)
        self._adopt(
            version, json.loads(self._marker(version).read_text()) if version else {}
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for a dry run; it lasts as long as the Spark application."""
        return cls(spark, create_scratch_dir(spark, "trial"))

    def finished(self, step: str) -> dict | None:
        """Return the metadata saved by :meth:`Publication.finish`, or None for a pending step."""
        return self._steps.get(step)

    def has(self, name: str) -> bool:
        """Return whether anything has been published to the table."""
        return name in self._tables

    def folder(self, name: str) -> str:
        """Return the table's directory, which is stable across commits."""
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents. The DataFrame is valid until the next overwrite."""
        if not self.has(name) and name in self._opening:
            return self._opening[name]()
        if self._table(name).supersedes_opening or name not in self._opening:
            return self.published(name)
        return self._opening[name]().unionByName(
            self.published(name), allowMissingColumns=True
        )

    def published(self, name: str, subdirs: list[str] | None = None) -> DataFrame:
        """Read the published rows, excluding initial data, optionally from ``subdirs`` only."""
        table = self._table(name)
        schema = StructType.fromJson(table.schema)
        return table.storage.read(self.spark, schema, self.folder(name), subdirs)

    def read_days(self, name: str, days: Iterable[date | None]) -> DataFrame:
        """Read the given days of a date-partitioned table without listing other partitions."""
        partition_col = self._table(name).storage.partition_by
        paths = (
            self._root / f"{name}/{partition_col}={day or _NULL_PARTITION}"
            for day in days
        )
        return self.published(name, [path.uri for path in paths if path.exists()])

    @contextmanager
    def publish(self) -> Iterator[Publication]:
        """Commit all writes in the block when it exits, or none of them if it raises."""
        publication = Publication(self)
        yield publication
        tables = {name: asdict(table) for name, table in publication.tables.items()}
        commit = {
            "steps": publication.steps,
            "tables": tables,
            "moves": publication.moves,
        }
        self._marker(self.version + 1).create_text(json.dumps(commit))
        self._adopt(self.version + 1, commit)
        for name, (result, paths) in publication.loads.items():
            result.scan = partial(
                self.published, name, [self.folder(path) for path in paths]
            )

    def _adopt(self, version: int, commit: dict) -> None:
        """Apply a commit. A move is pending while its staging path exists but its target does not."""
        self.version, self._steps = version, commit.get("steps", {})
        self._tables = {
            name: _TableState(**{**entry, "storage": StorageFormat(**entry["storage"])})
            for name, entry in commit.get("tables", {}).items()
        }
        for source, target, staging_path in commit.get("moves", []):
            if (
                not (self._root / staging_path).exists()
                or (self._root / target).exists()
            ):
                continue
            if self._read_only:
                self._half_made = True
            else:
                (self._root / source).move_to(self._root / target)

    def _marker(self, version: int) -> StoragePath:
        return self._root / f"_commits/{version:010d}.json"

    def _table(self, name: str) -> _TableState:
        if self._half_made:
            raise RuntimeError(
                f"a publication to {self.root} is under way or was interrupted"
            )
        if not self.has(name):
            raise LookupError(f"no table {name} has been published to {self.root}")
        return self._tables[name]


class Publication:
    """The staged writes of a :meth:`Warehouse.publish` block: one per table, from any thread."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._staging = f"{STAGING}/{uuid.uuid4().hex}"
        self.tables = dict(warehouse._tables)
        self.steps = dict(warehouse._steps)
        self.moves: list[tuple[str, str, str]] = []
        self.loads: dict[str, tuple[WriteResult, list[str]]] = {}

    def append(
        self,
        name: str,
        rows: DataFrame,
        storage: StorageFormat = PARQUET,
        **metrics: Column,
    ) -> WriteResult:
        """Append ``rows`` to a table, creating it if it does not exist."""
        table = self.tables.get(name) or _TableState(
            rows.schema.jsonValue(), storage, False
        )
        validate_schema(f"table {name}", StructType.fromJson(table.schema), rows.schema)
        return self._write(name, rows, table, None, metrics)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        storage: StorageFormat = PARQUET,
        **metrics: Column,
    ) -> WriteResult:
        """Overwrite the entire table with ``rows``."""
        table = _TableState(rows.schema.jsonValue(), storage, True)
        return self._write(name, rows, table, "table", metrics)

    def replace_partitions(
        self, name: str, rows: DataFrame, storage: StorageFormat, **metrics: Column
    ) -> WriteResult:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        table = _TableState(rows.schema.jsonValue(), storage, True)
        return self._write(name, rows, table, "partitions", metrics)

    def rewrite(self, name: str, rows: DataFrame) -> WriteResult:
        """Overwrite the table's published rows without superseding its initial data."""
        return self._write(name, rows, self.tables[name], "table", {})

    def finish(self, step: str, **metadata: object) -> None:
        """Mark ``step`` complete in the same commit as the writes, so that a restart skips it."""
        self.steps[step] = metadata

    def _write(
        self,
        name: str,
        rows: DataFrame,
        table: _TableState,
        overwrite_scope: str | None,
        metrics: Mapping[str, Column],
    ) -> WriteResult:
        root = self._warehouse._root
        version = self._warehouse.version + 1
        staging_path = f"{self._staging}/{name}"
        result = table.storage.write(rows, (root / staging_path).uri, **metrics)
        partitions = _list_partition_paths(
            root / staging_path, table.storage.partition_by
        )
        renames = {
            staging_path + part: f"{name}{part}/load={version}" for part in partitions
        }
        self.tables[name], self.loads[name] = table, (result, list(renames.values()))

        # If no partitions were written, the empty staging directory becomes the table directory.
        renames = renames or {staging_path: name}
        replacements_by_scope = {
            "table": {name: next(iter(renames))},
            "partitions": {name + part: staging_path + part for part in partitions},
        }
        for old_path, replacement in replacements_by_scope.get(
            overwrite_scope, {}
        ).items():
            if (root / old_path).exists():
                self.moves.append(
                    (old_path, f"{SUPERSEDED}/{version}/{old_path}", replacement)
                )
        self.moves += [(source, target, source) for source, target in renames.items()]
        return result


def _list_partition_paths(
    base_dir: StoragePath, columns: str | list[str] | None
) -> list[str]:
    """Return the leaf partition paths relative to ``base_dir``, or ``[""]`` if unpartitioned."""
    paths = [base_dir]
    for _ in [columns] if isinstance(columns, str) else columns or []:
        paths = [path / name for path in paths for name in path.names() if "=" in name]
    return [path.uri.removeprefix(base_dir.uri) for path in paths]
