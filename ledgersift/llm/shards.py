"""Parquet directories bucketed by key, so Spark can join and group them without a shuffle.

Spark supports bucketing only through its catalog, so each call temporarily registers the directory
as an external table. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    monotonically_increasing_id,
    shiftright,
)

from ledgersift.llm.frames import get_shuffle_partitions, row_as_struct
from ledgersift.runtime import create_scratch_dir

BLOCK_BITS = 12

_BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"
# Parquet must check its buffer size after every row, because one segment row can be megabytes.
_SEGMENT_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class BlockStore:
    """A bucketed scratch table that supports selecting rows by id without shuffling them.

    ``rows`` holds the original columns in the struct ``row`` and a unique row id in ``place``.
    Consecutive rows form a block, and only the requested ids are shuffled to their blocks.
    """

    def __init__(self, table: DataFrame):
        spark = table.sparkSession
        n_shards = get_shuffle_partitions(table)
        path = f"{create_scratch_dir(spark, 'blocks')}/data"
        numbered_df = table.select(monotonically_increasing_id(), row_as_struct(table))
        blocks = numbered_df.toDF("place", "row").withColumn("block", _block_id())
        write_shards(blocks, path, "block", n_shards)
        self.rows = read_shards(
            spark, path, blocks.schema.toNullable().toDDL(), "block", n_shards
        )

    def picked(self, row_ids: DataFrame, inverse: bool = False) -> DataFrame:
        """Return the rows whose ``place`` is in ``row_ids``, or all other rows if ``inverse``."""
        ids_by_block = row_ids.groupBy(_block_id().alias("block")).agg(
            collect_set("place").alias("places")
        )
        joined_df = self.rows.join(ids_by_block.hint("shuffle_hash"), "block", "left")
        is_requested = array_contains("places", col("place")).eqNullSafe(True)
        return joined_df.filter(is_requested != inverse).select("place", "row")


def _block_id() -> Column:
    return shiftright("place", BLOCK_BITS)


def write_segments(segments: DataFrame, path: str | None) -> DataFrame:
    """Write index rows with ``segment`` ids to a new path or scratch space and read them back."""
    spark = segments.sparkSession
    path = path or f"{create_scratch_dir(spark, 'index')}/segments"
    numbered_df = segments.withColumn("segment", monotonically_increasing_id())
    numbered_df.write.options(**_SEGMENT_WRITER_OPTIONS).parquet(path)
    return spark.read.schema(numbered_df.schema).parquet(path)


def write_shards(df: DataFrame, path: str, key: str, n_shards: int) -> None:
    """Write ``df`` to a new ``path``. Each task writes one sorted file per bucket it holds."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(n_shards, key).sortBy(key)
        writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")


def read_shards(
    spark: SparkSession, path: str, schema: str, key: str, n_shards: int
) -> DataFrame:
    """Read the directories matching the glob ``path`` as one table, with one bucket per task."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key})"
            f" INTO {n_shards} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def stored_order(spark: SparkSession) -> Iterator[None]:
    """Let jobs in this context use the buckets' sort order, which Spark ignores by default."""
    previous_value = spark.conf.get(_BUCKET_ORDERING_CONF)
    spark.conf.set(_BUCKET_ORDERING_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_BUCKET_ORDERING_CONF, previous_value)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"shards_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
