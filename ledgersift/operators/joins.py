"""Joins that keep partitions balanced when the join key is skewed.

None of them forces a broadcast: Spark broadcasts a side once runtime statistics show it is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgersift.runtime import materialize_with_metric

Keys = str | Sequence[str]

HOT_KEY_THRESHOLD = 0.01
HOT_KEY_SAMPLE_FRACTION = 0.05
TILE_SIZE = 500
TILES_PER_TASK = 4
MAX_BROADCAST_ROWS = 100_000


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _hash_expr(columns: Iterable[str]) -> str:
    return f"xxhash64(`{'`, `'.join(columns)}`)"


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with one row per key.

    Adaptive query execution splits a skewed partition only if the join reads both inputs directly
    from its own shuffles. If the table was just aggregated by the key, the join would reuse that
    partitioning and lose skew handling, so the key's hash is added to the join condition. Putting
    the hash first also speeds up the sort: Spark compares an eight-byte prefix before whole rows,
    and that prefix rarely distinguishes zero-padded or composite keys.
    """
    keys = _normalize_keys(on)
    key_types = [
        [dtypes[key] for key in keys]
        for dtypes in (dict(rows.dtypes), dict(table.dtypes))
    ]
    if key_types[0] != key_types[1]:
        raise TypeError(
            f"{keys} must have the same types on both sides to hash alike, not {key_types}"
        )
    renamed = {key: f"_table_{key}" for key in keys}
    conditions = [f"{_hash_expr(keys)} = {_hash_expr(renamed.values())}"]
    conditions += [
        f"`{left_key}` = `{right_key}`" for left_key, right_key in renamed.items()
    ]
    joined = rows.join(
        table.withColumnsRenamed(renamed), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*renamed.values())


def hint_merge_join_if_large(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join if ``rows`` is large, so that each task holds only its own partition.

    Spark estimates a projection's size from its share of the compressed files, and would broadcast
    millions of rows to every task. This triggers a count, so ``rows`` should be a direct table scan.
    """
    return rows.hint("merge") if rows.count() > MAX_BROADCAST_ROWS else rows


def semi_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key occurs in ``other``. Both sides may contain duplicate keys."""
    return lookup_join(
        rows, other.select(_normalize_keys(on)).distinct(), on, "left_semi"
    )


def anti_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key does not occur in ``other``. Null keys never match."""
    return lookup_join(
        rows, other.select(_normalize_keys(on)).distinct(), on, "left_anti"
    )


def flag_present(
    rows: DataFrame, other: DataFrame, on: Keys, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's key occurs in ``other``."""
    flagged_keys = (
        other.select(_normalize_keys(on)).distinct().withColumn(flag_column, lit(True))
    )
    return lookup_join(rows, flagged_keys, on).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def hot_keys(
    rows: DataFrame, keys: Keys, share: float = HOT_KEY_THRESHOLD
) -> dict[str, list[int]]:
    """Return, per key column, the hashes of values found in more than about ``share`` of the rows.

    A single shuffle-free pass gives at most ``1 / share`` hashes per column. They only affect
    partitioning, never the join result, so an estimate from a sample is sufficient.
    """
    key_columns = _normalize_keys(keys)
    hashed = rows.select([xxhash64(name).alias(name) for name in key_columns])
    frequent = hashed.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).freqItems(
        key_columns, share
    )
    return frequent.toDF(*key_columns).first().asDict()


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: Keys, hot: Sequence[int], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup_join`, salting the keys found by :func:`hot_keys` across all partitions.

    The salt is the row's input partition ID. It separates even identical rows and, unlike a random
    salt, is deterministic across task retries. For composite keys, ``hot`` refers to the first
    column.
    """
    if not hot:
        return lookup_join(rows, table, on, how)
    keys = _normalize_keys(on)
    num_salts = _get_shuffle_partitions(rows)
    is_hot = expr(f"{_hash_expr(keys[:1])} IN ({', '.join(map(str, sorted(hot)))})")
    salted_rows = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated_table = table.withColumn("_salt", explode(salt_values))
    return lookup_join(salted_rows, replicated_table, [*keys, "_salt"], how).drop(
        "_salt"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_id: str,
    right_id: str,
    side: int = TILE_SIZE,
) -> DataFrame:
    """Run a many-to-many inner join with bounded output per task.

    A key's output can be huge while its input is too small for Spark to detect skew. Keys with more
    than ``side`` rows on either side are therefore split into tiles of about ``side`` by ``side``
    rows by hashing each side's ID column. Without such keys this is a plain join.
    """
    tagged_keys = left.select(on, lit(True).alias("_left")).union(
        right.select(on, lit(False))
    )
    grid_sizes = (
        tagged_keys.filter(col(on).isNotNull())
        .groupBy(on)
        .agg(
            expr(f"greatest(1, ceil(count_if(_left) / {side})) AS _tile_rows"),
            expr(f"greatest(1, ceil(count_if(NOT _left) / {side})) AS _tile_columns"),
        )
    )
    tile_count = col("_tile_rows") * col("_tile_columns")
    grids, total_tiles = materialize_with_metric(
        grid_sizes.filter(tile_count > 1), F.sum(tile_count)
    )
    if not total_tiles:
        return left.join(right, on)

    tile_keys = [on, "_tile_row", "_tile_column"]
    num_partitions = max(_get_shuffle_partitions(left), total_tiles // TILES_PER_TASK)

    def axis_size(axis: str) -> Column:
        return coalesce(f"{axis}s", lit(1))

    def assign_tiles(
        rows: DataFrame, id_column: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return (
            lookup_join(rows, grids, on)
            .withColumn(hash_axis, pmod(xxhash64(id_column), axis_size(hash_axis)))
            .withColumn(
                replicate_axis, explode(sequence(lit(0), axis_size(replicate_axis) - 1))
            )
            .drop("_tile_rows", "_tile_columns")
            .repartition(num_partitions, *tile_keys)
        )

    left_tiled = assign_tiles(left, left_id, "_tile_row", "_tile_column")
    right_tiled = assign_tiles(right, right_id, "_tile_column", "_tile_row")
    return left_tiled.join(right_tiled, tile_keys).drop("_tile_row", "_tile_column")
