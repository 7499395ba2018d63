"""Convert between Arrow batches and plain tuples for row-by-row processing in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple. Numeric columns must not contain nulls."""
    for batch in batches:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in batch)
        )


def tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = _ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        yield pa.record_batch(columns, schema)


def map_tuples(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    ddl: str,
    batch_size: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields rows with the schema ``ddl``.

    Each task buffers at most ``batch_size`` output rows at a time.
    """
    schema = ddl_to_arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tuples_to_batches(func(batches_to_tuples(batches)), schema, batch_size)

    return df.mapInArrow(map_batches, ddl)
