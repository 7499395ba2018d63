"""Look up watchlist entries together with the group they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ledgersift.functions import ColumnLike
from ledgersift.functions.text import match_key, recode
from ledgersift.operators.rows import union_all
from ledgersift.plans.watchlist.sync import LIVE_STORES
from ledgersift.sources.codebook import CodeBook

# List types whose entries are not names: countries and bank identifier codes.
ENTRY_KINDS = {"2": "COUNTRY", "7": "BIC"}
GOODS_LIST_TYPE = "6"


def entry_kind(list_type: ColumnLike) -> Column:
    """Map a list type to the kind of value it is screened against: COUNTRY, BIC or NAME."""
    return recode(list_type, ENTRY_KINDS, "NAME")


def join_group_details(
    entries: DataFrame, codes: CodeBook, how: str = "inner"
) -> DataFrame:
    """Add each entry's ``group_description`` and ``list_type``, joining on store and group."""
    groups = union_all(
        codes.entries(f"{store}_GROUP")
        .select(lit(store), "code", "label", "kind")
        .toDF("store", "group_code", "group_description", "list_type")
        for store in LIVE_STORES
    )
    keyed_entries = entries.withColumn("group_code", col("group_no").cast("string"))
    return keyed_entries.join(groups, ["store", "group_code"], how).drop("group_code")


def find_entries(
    entries: DataFrame,
    codes: CodeBook,
    group_no: int | None = None,
    name: str | None = None,
    entity_id: int | None = None,
) -> DataFrame:
    """Return the name, country and BIC entries matching the filters, ordered by group description.

    Soft-deleted entries are included. ``name`` is compared ignoring case and trailing spaces.
    """
    kind = entry_kind("list_type")
    value = when(kind == "COUNTRY", col("country")).otherwise(col("entry_name"))
    result = join_group_details(entries, codes).select(
        "entry_id",
        "store",
        "group_no",
        "group_description",
        kind.alias("entry_kind"),
        value.alias("entry_value"),
        match_key(value).alias("search_name"),
        "entity_id",
        "deleted",
    )
    if group_no is not None:
        result = result.filter(col("group_no") == group_no)
    if name is not None:
        result = result.filter(col("search_name") == match_key(lit(name)))
    if entity_id is not None:
        result = result.filter(col("entity_id") == entity_id)
    # Also sort by entry_id so that a large group can be split across range partitions.
    return result.orderBy("group_description", "entry_id")
