"""Assign consecutive row numbers to a whole table without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from ledgersift.runtime import materialize

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1, sorted by ``order_by``, which should be a unique key.

    The rows are range-partitioned, sorted and materialized, so the numbers are stable across task
    retries. Each partition is then offset by the row count of the preceding partitions; only one
    count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _POSITION_BITS).cast("int")
    position = col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = expr(
        f"array({', '.join(f'{n}L' for n in accumulate(counts, initial=1))})"
    )
    return sorted_df.withColumn(output_col, offsets[partition_id] + position).drop(
        "_id"
    )


def highest(df: DataFrame, column: str) -> Column:
    """Return the maximum of ``column`` as a scalar subquery, or 0 if it has no values."""
    return df.select(coalesce(F.max(column), lit(0))).scalar()


def assign_next_ids(
    new_df: DataFrame, existing_df: DataFrame, order_by: Sequence[str], id_col: str
) -> DataFrame:
    """Assign sequential ids to ``new_df``, continuing from the maximum id in ``existing_df``."""
    return add_row_numbers(new_df, order_by, id_col).withColumn(
        id_col, col(id_col) + highest(existing_df, id_col)
    )
