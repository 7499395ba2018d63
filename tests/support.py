"""Small helpers for building inputs and reading results."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift import runtime
from ledgersift.filesystem import StoragePath
from ledgersift.sources.folders import StorageFormat
from ledgersift.sources.schemas import SCHEMAS
from ledgersift.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def write_table(path: Path, table: str, records: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    assert {name for record in records for name in record} <= set(schema.names)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = (frame.select(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def read_column_without_spark(directory: Path | str, column: str) -> list:
    """Return a column's sorted values from all Parquet files under ``directory``, using PyArrow."""
    files = Path(directory).rglob("*.parquet")
    return sorted(
        v for file in files for v in pq.ParquetFile(file).read()[column].to_pylist()
    )


def collect_as_dict(frame: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = rows(frame, key_col, value_col)
    assert len(pairs) == len(dict(pairs)), f"{key_col} repeats"
    return dict(pairs)


def code(code_set: str, code: str, label: str | None = None, **extra_fields) -> dict:
    return {"code_set": code_set, "code": code, "label": label, **extra_fields}


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_passes() -> Iterator[list[str]]:
    """Capture the physical plan of each iteration that a job materializes within the block."""
    plans = []
    original_materialize = runtime.materialize

    def materialize_spy(frame):
        plans.append(get_executed_plan(frame))
        return original_materialize(frame)

    with mock.patch.object(runtime, "materialize", materialize_spy):
        yield plans


@contextmanager
def folders_scanned(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, filled on exit, of paths scanned in the block, excluding footer-only scans."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scanned_paths = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    previous_id = get_latest_execution_id()
    yield scanned_paths
    for execution_id in range(previous_id + 1, get_latest_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        for node_desc in (nodes.apply(i).desc() for i in range(nodes.size())):
            if "PushedAggregation: [COUNT(*)]" not in node_desc:
                scanned_paths += re.findall(
                    r"FileIndex\(\d+ paths\)\[(.*?)\]", node_desc
                )


def count_scanned_rows(frame: DataFrame) -> int:
    """Execute a shuffle-free plan and return the number of rows decoded by its file scan."""
    frame.collect()
    scan = frame._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def rows_shuffled(frame: DataFrame) -> int:
    """Execute a plan with AQE disabled and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with settings(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        frame.collect()
    return sum_shuffle_records(frame._jdf.queryExecution().executedPlan())


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_after_writing(table: str) -> Iterator[None]:
    """Simulate a crash after ``table`` is written to staging but before it is published."""
    original_write = StorageFormat.write

    def write_then_crash(storage, data, directory, **metrics):
        result = original_write(storage, data, directory, **metrics)
        if re.search(rf"_staging/(\w+/)?{table}(-\w+)?$", directory):
            raise SimulatedCrash(table)
        return result

    with mock.patch.object(StorageFormat, "write", write_then_crash):
        yield


@contextmanager
def stop_at_rename(number: int) -> Iterator[None]:
    """Simulate a crash just before the directory rename with zero-based index ``number``."""
    original_move = StoragePath.move_to
    call_counter = count()

    def move_or_crash(source, target):
        if next(call_counter) == number:
            raise SimulatedCrash(source.uri)
        original_move(source, target)

    with mock.patch.object(StoragePath, "move_to", move_or_crash):
        yield
