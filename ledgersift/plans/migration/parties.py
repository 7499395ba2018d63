"""Merge the directors, shareholders and other related parties of migrated customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, explode, expr, lit, when

from ledgersift.functions.flags import combine_masks
from ledgersift.functions.lists import tokens
from ledgersift.functions.text import match_key
from ledgersift.operators.changes import update_where
from ledgersift.plans.migration.customers import (
    explode_mapped_items,
    get_target_customers,
)
from ledgersift.stamp import Stamp

# Related-party roles; only OTH ("other") has subtypes.
ROLES = ["APP", "BOD", "LA", "MC", "MS", "OTH"]
OTHER_ROLE = "OTH"

PARTY_FIELDS = ["party_role", "reference", "deleted"]


def merged_parties(
    buffer: DataFrame, key_map: DataFrame, parties: DataFrame, stamp: Stamp
) -> DataFrame:
    """Upsert staged parties and return all parties of the migrated customers with an ``operation``.

    An existing party gains the staged watch flags (UPDATE), or is unchanged if it has no staged
    match (KEEP). A new party (INSERT) is marked deleted only if it is deleted in every source row.
    """
    join_keys = ["customer_key", "target_no", "party_role", "reference_key"]
    incoming = (
        explode_mapped_items(buffer, key_map, "parties", *PARTY_FIELDS, "flag_mask")
        .filter(col("party_role").isin(ROLES))
        .withColumn("reference_key", match_key("reference"))
        .groupBy(*join_keys)
        .agg(
            expr(
                "struct(bit_or(flag_mask) AS mask, bool_and(deleted) AS deleted) AS staged"
            )
        )
    )
    existing = parties.join(get_target_customers(key_map), "customer_key").withColumns(
        {"reference_key": match_key("reference"), "is_held": lit(True)}
    )
    is_new = col("is_held").isNull()
    is_staged = col("staged").isNotNull()
    insert_values = {
        "reference": col("reference_key"),
        "deleted": col("staged.deleted"),
        **stamp.columns("created"),
    }
    merged = update_where(
        existing.join(incoming, join_keys, "full"), is_new, insert_values
    )
    combined_mask = combine_masks("flag_mask", "staged.mask")
    merged = update_where(merged, is_staged, {"flag_mask": combined_mask})
    operation = when(is_new, "INSERT").when(is_staged, "UPDATE").otherwise("KEEP")
    return merged.select("target_no", *parties.columns, operation.alias("operation"))


def explode_subtypes(parties: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode OTH parties to one row per subtype, normalizing reference and subtype for matching."""
    exploded = parties.filter(col("party_role") == OTHER_ROLE).select(
        *passthrough_columns,
        "reference",
        explode(tokens("subtypes")).alias("subtype"),
        "deleted",
    )
    return exploded.withColumns(
        {name: match_key(name) for name in ("reference", "subtype")}
    )


def build_new_subtypes(
    buffer: DataFrame, key_map: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the staged subtype codes that are not in ``existing`` for the same party."""
    join_keys = ["customer_key", "reference", "subtype"]
    staged = explode_mapped_items(buffer, key_map, "parties", *PARTY_FIELDS, "subtypes")
    return (
        explode_subtypes(staged, "customer_key", "target_no")
        .groupBy("target_no", *join_keys)
        .agg(bool_and("deleted").alias("deleted"))
        .join(existing.select(join_keys), join_keys, "left_anti")
    )
