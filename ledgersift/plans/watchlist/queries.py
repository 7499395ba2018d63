"""Watchlist queries over a directory of source tables. Jobs run here write to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from ledgersift.plans.watchlist import directory, lists, sync
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse
from ledgersift.stamp import Stamp


def watchlist_primary_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sanctioned name with its entity's first non-deleted address, ID and birth date."""
    tables = SourceTables(spark, data_dir)
    return lists.primary_list(tables["feed_entity"], tables.codes)


def watchlist_strong_alias_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary list with gender, excluding weak aliases."""
    tables = SourceTables(spark, data_dir)
    return lists.strong_alias_list(tables["feed_entity"], tables.codes)


def watchlist_ownership_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of active entities owned or controlled by sanctioned parties."""
    tables = SourceTables(spark, data_dir)
    return lists.ownership_list(tables["feed_entity"], tables.codes)


def watchlist_identifier_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document and registration numbers of sanctioned or owned entities."""
    tables = SourceTables(spark, data_dir)
    return lists.identifier_list(tables["feed_entity"], tables.codes)


def watchlist_jurisdiction_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one authority's sanctions list, including deceased people with no sanctioned alias."""
    tables = SourceTables(spark, data_dir)
    return lists.jurisdiction_list(
        tables["feed_entity"], tables.codes, sync.DEFAULT_AUTHORITY
    )


def watchlist_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the four head-office lists and return every live-store entry with its outcome."""
    warehouse = _sync_to_warehouse(spark, data_dir, sync.HEAD_OFFICE_PROFILE)
    return warehouse.read(sync.ENTRIES).select(*_entry_snapshot_columns(), "outcome")


def watchlist_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of a head-office sync: one row per change, with its action code."""
    warehouse = _sync_to_warehouse(spark, data_dir, sync.HEAD_OFFICE_PROFILE)
    return warehouse.read(sync.AUDIT).select(
        *_entry_snapshot_columns(), "action_code", "action_time"
    )


def watchlist_branch_sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by store, group and outcome after a sync with the branch profile."""
    entries = _sync_to_warehouse(spark, data_dir, sync.BRANCH_PROFILE).read(
        sync.ENTRIES
    )
    return entries.groupBy("store", "group_no", "outcome").agg(
        count("*").alias("entries")
    )


def watchlist_branch_entry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jurisdiction list's entry IDs after a sync; new IDs continue the sequence."""
    tables = SourceTables(spark, data_dir)
    (target,) = sync.build_list_targets(
        {"jurisdiction": sync.HEAD_OFFICE_PROFILE["jurisdiction"]}
    )
    feed_entries = sync.build_lists(
        tables["feed_entity"], tables.codes, [target], allow_empty=True
    )
    merged = sync.merge_entries(tables["list_entry"], feed_entries, [target], Stamp())
    return merged.filter(target.scope).selectExpr(
        "entry_id", "entity_id", "entry_name", "outcome = 'INSERT' AS is_new"
    )


def watchlist_with_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all name, country and BIC entries with their group description."""
    tables = SourceTables(spark, data_dir)
    return directory.find_entries(tables["list_entry"], tables.codes)


def watchlist_stale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return details that differ from the feed without a version change, which a sync ignores."""
    tables = SourceTables(spark, data_dir)
    targets = sync.build_list_targets(sync.HEAD_OFFICE_PROFILE)
    feed_entries = sync.build_lists(
        tables["feed_entity"], tables.codes, targets, allow_empty=True
    )
    return sync.find_stale_details(
        sync.filter_live_stores(tables["list_entry"]), feed_entries, targets
    )


def watchlist_ownership_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names missing from the ownership list only due to a category dash/hyphen mismatch."""
    tables = SourceTables(spark, data_dir)
    exact_matches = lists.ownership_list(tables["feed_entity"], tables.codes)
    normalized_matches = lists.ownership_list(
        tables["feed_entity"], tables.codes, fold_dashes=True
    )
    return normalized_matches.join(exact_matches, "entity_id", "left_anti")


def _sync_to_warehouse(
    spark: SparkSession, data_dir: str, profile: sync.SyncProfile
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    tables = SourceTables(spark, data_dir)
    sync.run_sync(
        tables, warehouse, sync.build_list_targets(profile), Stamp(), allow_empty=True
    )
    return warehouse


def _entry_snapshot_columns() -> list[Column | str]:
    old_entry_id = expr("if(outcome = 'INSERT', NULL, entry_id)").alias("old_entry_id")
    return [
        "store",
        "group_no",
        old_entry_id,
        "entity_id",
        "entry_name",
        *sync.CONTENT_COLUMNS,
    ]
