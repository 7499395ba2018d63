"""Table updates and upserts as pure functions that return the new table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from ledgersift.operators.joins import anti_join


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to the given expressions or constants on the rows where ``condition`` holds."""
    return table.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def upsert(table: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Update matching rows with the values in ``changes``, including nulls, and insert the rest.

    Both sides must have one row per key. Columns missing from ``changes`` keep their values.
    """
    update_columns = [name for name in changes.columns if name not in keys]
    joined = table.join(
        changes.select(*keys, struct(*update_columns).alias("_new")), keys, "full"
    )
    values = {name: col(f"_new.{name}") for name in update_columns}
    return update_where(joined, isnotnull("_new"), values).select(table.columns)


def replace_groups(table: DataFrame, replacements: DataFrame, key: str) -> DataFrame:
    """Delete all rows whose key occurs in ``replacements``, then append ``replacements``."""
    return anti_join(table, replacements, key).unionByName(
        replacements.select(table.columns)
    )
