"""Union the per-region or per-branch copies of a table into one DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgersift.operators.rows import union_all
from ledgersift.runtime import concurrently
from ledgersift.sources.schemas import validate_schema


def read_region(
    spark: SparkSession, path_pattern: str, region: str, schema: str
) -> DataFrame:
    """Read one region's Parquet table, substituting ``{region}`` in ``path_pattern``.

    Its columns must match ``schema``, in any order.
    """
    expected_schema = StructType.fromDDL(schema)
    df = spark.read.parquet(path_pattern.format(region=region))
    validate_schema(f"region {region}", df.schema, expected_schema, exact=True)
    return df.select(lit(region).alias("region"), *expected_schema.names)


def read_regions(
    spark: SparkSession, path_pattern: str, regions: Sequence[str], schema: str
) -> DataFrame:
    """Read the given regions and union them by column name, without a shuffle.

    ``region`` is a literal in each branch of the union, so filtering on it prunes other regions.
    """
    if not regions:
        raise ValueError("no region was named")
    readers = (
        partial(read_region, spark, path_pattern, region, schema) for region in regions
    )
    return union_all(concurrently(spark, *readers))
