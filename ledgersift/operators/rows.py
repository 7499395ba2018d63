"""DataFrame reshaping: exploding child records, unions, fixed layouts and top rows per key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, min_by, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.functions import ColumnLike
from ledgersift.functions.lists import select_item_fields


def explode_children(
    parent_df: DataFrame,
    array_col: str,
    fields: Sequence[str],
    keep: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Explode ``array_col``, selecting the parent's ``keep`` columns and each item's ``fields``."""
    return parent_df.select(*keep, inline(select_item_fields(array_col, fields)))


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each entry of ``column_types`` that ``df`` lacks."""
    existing = set(df.columns)
    return df.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in column_types.items()
            if name not in existing
        }
    )


def conform_to_layout(
    df: DataFrame, layout: Sequence[str], constants: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the ``layout`` columns in order, filling missing ones with a constant or ``''``."""
    existing, constants = set(df.columns), constants or {}
    return df.select(
        [
            name if name in existing else lit(constants.get(name, "")).alias(name)
            for name in layout
        ]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnLike
) -> DataFrame:
    """Return the row with the smallest non-null ``order_by`` per key, using map-side aggregation."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(min_by(payload, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies limits of up to 1,000 in each input task first, so a hot key sends few rows to
    the shuffle. For larger limits, raise ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows uniformly from each stratum.

    Rows are ranked by a hash of the seed and their ``id_cols``, so the sample is independent of
    row order and partitioning.
    """
    row_hash = xxhash64(lit(seed), *strata, *id_cols)
    return top_n_per_key(df, strata, [row_hash, *id_cols], size, "_draw").drop("_draw")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, e.g. a log record, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
