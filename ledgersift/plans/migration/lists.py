"""Migrate the acquired bank's watchlists and the screening settings they require.

Every new setting starts disabled, so no list raises alerts before compliance has approved it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    explode,
    lit,
    sequence,
)

from ledgersift.functions.dates import parse_timestamp
from ledgersift.functions.text import mask_user_id, match_key, null_to_empty
from ledgersift.operators.joins import anti_join
from ledgersift.operators.numbering import assign_next_ids, highest
from ledgersift.operators.rows import union_all
from ledgersift.plans.watchlist.directory import GOODS_LIST_TYPE, entry_kind
from ledgersift.sources.codebook import CodeBook

# Entries are duplicates if these columns match, ignoring case and trailing spaces (null equals '').
COMPARISON_COLUMNS = (
    "entry_name native_name address city country id_type id_number dob remark".split()
)

# Matching parameters for new settings, with the defaults used when the code table has no value.
SETTING_DEFAULTS = {
    "alias_strength": 7,
    "short_name_length": 0,
    "native_name_length": 0,
}

# Domestic wires are screened against the lists of this module.
WIRE_MODULE = "CUSTOMER"


def get_numbered_groups(codes: CodeBook, store: str) -> DataFrame:
    """Return the store's watchlist groups whose code is a plain positive integer."""
    groups = codes.entries(f"{store}_GROUP").filter(
        col("code").rlike(r"\A[1-9]\d{0,8}\z")
    )
    return groups.select(
        col("code").try_cast("int").alias("group_no"),
        col("kind").alias("list_type"),
        col("label").alias("description"),
        "created_by",
        parse_timestamp("created_text").alias("created"),
    )


def renumber_groups(
    incoming: DataFrame, existing: DataFrame, prefix: str, actor: str
) -> DataFrame:
    """Map incoming groups to new numbers after the existing ones, preserving their order."""
    source_groups = incoming.withColumnRenamed("group_no", "old_group")
    return assign_next_ids(source_groups, existing, ["old_group"], "group_no").select(
        "old_group",
        col("group_no").cast("int").alias("new_group"),
        "list_type",
        concat(lit(prefix), null_to_empty("description")).alias("description"),
        mask_user_id("created_by", actor).alias("created_by"),
        "created",
    )


def build_new_entries(
    entries: DataFrame, group_map: DataFrame, existing: DataFrame, actor: str
) -> DataFrame:
    """Return the staged entries to insert, with their new ``group_no`` and ``destination`` table.

    Goods lists are excluded because they are not screened. Names and bank codes that already
    appear in any group of the branch's ``existing`` entries are also excluded.
    """
    screened_groups = group_map.filter(col("list_type") != GOODS_LIST_TYPE).select(
        col("old_group").alias("group_no"),
        "new_group",
        entry_kind("list_type").alias("destination"),
    )
    mapped_entries = entries.filter("store = 'INCOMING'").join(
        screened_groups, "group_no"
    )
    dedup_key = array(*(null_to_empty(match_key(name)) for name in COMPARISON_COLUMNS))
    new_entries = anti_join(
        mapped_entries.withColumn("content", dedup_key),
        existing.filter("destination <> 'COUNTRY'").withColumn("content", dedup_key),
        ["destination", "content"],
    )
    target_values = {
        "store": lit("BRANCH"),
        "group_no": col("new_group"),
        "created_by": mask_user_id("created_by", actor),
        "created": parse_timestamp("created_text"),
    }
    return new_entries.withColumns(target_values).drop(
        "content", "new_group", "created_text"
    )


def get_screening_points(codes: CodeBook) -> DataFrame:
    """Return the name screening points and the groups already configured for each."""
    return codes.entries("SCREEN_POINT").selectExpr(
        "code AS screen_point",
        "kind AS module",
        "coalesce(group_nos, array()) AS group_nos",
    )


def build_new_settings(codes: CodeBook, group_map: DataFrame) -> DataFrame:
    """Build a disabled setting for each pair of screening point and new group that lacks one.

    New group numbers are consecutive, so they can be generated from their minimum and maximum.
    """
    min_group, max_group = (
        group_map.select(agg_func("new_group")).scalar() for agg_func in (F.min, F.max)
    )
    missing_groups = array_except(sequence(min_group, max_group), "group_nos")
    screening_points = get_screening_points(codes).withColumn("missing", missing_groups)
    settings = screening_points.select(
        "screen_point", explode("missing").alias("group_no"), "module"
    )
    parameters = {
        name: codes.int_setting(name.upper(), default)
        for name, default in SETTING_DEFAULTS.items()
    }
    return settings.withColumns({"enabled": lit(False), **parameters})


def build_next_wire_version(
    lists: DataFrame, rules: DataFrame, settings: DataFrame
) -> DataFrame:
    """Build the next domestic-wire settings version from all old and new lists and current rules."""
    current_version = lists.select(F.max("version_no")).scalar()
    new_groups = (
        settings.filter(col("module") == WIRE_MODULE).select("group_no").distinct()
    )
    items = union_all(
        [
            lists.selectExpr("'OLD_LIST' AS item_kind", "item", "enabled"),
            new_groups.selectExpr(
                "'NEW_LIST' AS item_kind",
                "string(group_no) AS item",
                "false AS enabled",
            ),
            rules.filter(col("version_no") == current_version).selectExpr(
                "'RULE' AS item_kind", "item"
            ),
        ]
    )
    return items.select((highest(lists, "version_no") + 1).alias("version_no"), "*")
