"""Merge newly built lists into the stored watchlist entries, with an audit trail.

Each list is merged into one group of one store. Within that group an entry's ``outcome`` is:

=========  ============  ==================  ========  ==========
In list    Stored entry  Version             Outcome   Audit code
=========  ============  ==================  ========  ==========
yes        none                              INSERT    01
yes        deleted       any                 REVIVE    01
yes        not deleted   differs             UPDATE    02
yes        not deleted   equal or missing    KEEP
no         live                              DELETE    03
no         not live                          KEEP
=========  ============  ==================  ========  ==========

Entries are soft-deleted so that past screening hits can still be explained.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from ledgersift.functions.dates import timestamp_ntz_literal
from ledgersift.functions.text import match_key, null_to_empty, recode
from ledgersift.operators.changes import update_where
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.numbering import assign_next_ids
from ledgersift.operators.rows import first_per_key, union_all, add_missing_columns
from ledgersift.plans.watchlist import lists
from ledgersift.runtime import concurrently, materialize, materialize_with_metric
from ledgersift.sources.codebook import CodeBook
from ledgersift.sources.folders import WriteResult, StorageFormat
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Publication, Warehouse
from ledgersift.stamp import Stamp

log = logging.getLogger(__name__)

LIVE_STORES = ["GLOBAL", "BRANCH"]
ENTRIES = "watchlist_entries"
AUDIT = "watchlist_audit"
DEFAULT_AUTHORITY = "Island Treasury"

# A profile maps each list that a site maintains to its store and group.
SyncProfile = Mapping[str, tuple[str, int]]
HEAD_OFFICE_PROFILE = {
    "primary": ("GLOBAL", 1),
    "ownership": ("GLOBAL", 27),
    "identifier": ("GLOBAL", 10),
    "jurisdiction": ("BRANCH", 5),
}
BRANCH_PROFILE = {
    "strong_alias": ("GLOBAL", 1),
    "ownership": ("BRANCH", 27),
    "identifier": ("BRANCH", 29),
}

ACTION_CODES = {"INSERT": "01", "REVIVE": "01", "UPDATE": "02", "DELETE": "03"}

IDENTITY_COLUMNS = ["store", "group_no", "entity_id", "entry_name"]
CONTENT_COLUMNS = ["updated", "deleted", *lists.DETAIL_COLUMNS]
_MERGE_KEY = ["store", "group_no", "entity_id", "name_key", "type_key"]
# Each synced group has its own partition. A store's manually maintained groups share one.
_GROUP_PARTITIONED_STORAGE = StorageFormat(partition_by=["store", "synced_group"])
_AUDIT_COLUMN_TYPES = {
    "created_by": "string",
    "changed_by": "string",
    "changed_at": "timestamp_ntz",
    "deleted_by": "string",
    "deleted_at": "timestamp_ntz",
}


class EmptyListError(ValueError):
    """A list has no rows. Merging it would delete its whole group, so it needs ``allow_empty``."""


@dataclass(frozen=True)
class ListTarget:
    """A list builder, and the store and group that its output is merged into."""

    build: Callable[[DataFrame, CodeBook], DataFrame]
    store: str
    group_no: int
    keyed_by_id_type: bool = False

    @property
    def scope(self) -> Column:
        """Predicate matching the entries in this target's store and group."""
        return (col("store") == self.store) & (col("group_no") == self.group_no)


def build_list_targets(
    profile: SyncProfile, authority: str = DEFAULT_AUTHORITY, fold_dashes: bool = False
) -> list[ListTarget]:
    """Validate a profile and build its targets. ``authority`` selects the jurisdiction list."""
    builders = {
        "primary": lists.primary_list,
        "strong_alias": lists.strong_alias_list,
        "ownership": partial(lists.ownership_list, fold_dashes=fold_dashes),
        "identifier": partial(lists.identifier_list, fold_dashes=fold_dashes),
        "jurisdiction": partial(lists.jurisdiction_list, authority=authority),
    }
    for name, (store, _) in profile.items():
        if name not in builders or store not in LIVE_STORES:
            raise ValueError(
                f"the lists are {list(builders)} and the stores {LIVE_STORES}"
            )
    if len(set(profile.values())) < len(profile):
        raise ValueError("two lists cannot be merged into the same group")
    return [
        ListTarget(
            builders[name], store, group_no, keyed_by_id_type=name == "identifier"
        )
        for name, (store, group_no) in profile.items()
    ]


def run_sync(
    tables: SourceTables,
    warehouse: Warehouse,
    targets: Sequence[ListTarget],
    stamp: Stamp,
    allow_empty: bool = False,
) -> dict[str, int]:
    """Sync the feed and return the number of entries per change type.

    The first run starts from the source table's entries, later runs from the published ones.
    Entries and audit rows are published together, so an interrupted run is safe to retry.
    """
    with warehouse.publish() as publication:
        write_result = write_sync(
            tables, warehouse, publication, targets, stamp, allow_empty
        )
    change_counts = {
        outcome: write_result.measures[outcome] for outcome in ACTION_CODES
    }
    log.info("wrote %d watchlist entries, with %s", write_result.count, change_counts)
    return change_counts


def write_sync(
    tables: SourceTables,
    warehouse: Warehouse,
    publication: Publication,
    targets: Sequence[ListTarget],
    stamp: Stamp,
    allow_empty: bool,
) -> WriteResult:
    """Write a sync's entries and audit rows to a publication, and return the entries' write result.

    Only the target groups' partitions are overwritten. If a group is being synced for the first
    time, it has no partition of its own yet, so the whole table is rewritten.
    """
    tables.check("feed_entity", "list_entry", "code_lookup")
    feed_entries = build_lists(
        tables["feed_entity"], tables.codes, targets, allow_empty
    )
    entries = add_missing_columns(
        read_current_entries(tables, warehouse), {"synced_group": "int"}
    )
    merged = merge_entries(entries, feed_entries, targets, stamp)
    merged = update_where(
        merged, in_target_groups(targets), {"synced_group": col("group_no")}
    )

    partitioned_groups = (warehouse.finished(ENTRIES) or {}).get("groups", [])
    new_groups = [
        [t.store, t.group_no]
        for t in targets
        if [t.store, t.group_no] not in partitioned_groups
    ]
    metrics = {outcome: count_if(col("outcome") == outcome) for outcome in ACTION_CODES}
    if new_groups:
        write_result = publication.replace(
            ENTRIES, merged, _GROUP_PARTITIONED_STORAGE, **metrics
        )
        publication.finish(ENTRIES, groups=partitioned_groups + new_groups)
    else:
        target_entries = merged.filter(in_target_groups(targets))
        write_result = publication.replace_partitions(
            ENTRIES, target_entries, _GROUP_PARTITIONED_STORAGE, **metrics
        )
    publication.append(AUDIT, build_audit_rows(write_result.rows, stamp))
    return write_result


def read_current_entries(tables: SourceTables, warehouse: Warehouse) -> DataFrame:
    """Read the last published entries, falling back to the source table before the first sync."""
    return (
        warehouse.read(ENTRIES)
        if warehouse.has(ENTRIES)
        else filter_live_stores(tables["list_entry"])
    )


def filter_live_stores(entries: DataFrame) -> DataFrame:
    """Filter to the stores used for screening, excluding staged entries."""
    return entries.filter(col("store").isin(LIVE_STORES))


def build_lists(
    entities: DataFrame,
    codes: CodeBook,
    targets: Sequence[ListTarget],
    allow_empty: bool = False,
) -> DataFrame:
    """Materialize each list once and union them into the desired entries of the target groups."""

    def build_list(target: ListTarget) -> DataFrame:
        df = add_missing_columns(
            target.build(entities, codes), dict.fromkeys(lists.DETAIL_COLUMNS, "string")
        )
        group_columns = {"store": lit(target.store), "group_no": lit(target.group_no)}
        df = df.withColumns(
            {**group_columns, "deleted": lit("N"), "city": null_to_empty("city")}
        )
        feed_entries, row_count = materialize_with_metric(
            df.select(*IDENTITY_COLUMNS, *CONTENT_COLUMNS), count("*")
        )
        if not row_count and not allow_empty:
            raise EmptyListError(
                f"the list for {target.store} group {target.group_no} is empty"
            )
        return feed_entries

    build_tasks = (partial(build_list, target) for target in targets)
    return union_all(concurrently(entities.sparkSession, *build_tasks))


def merge_entries(
    entries: DataFrame,
    feed_entries: DataFrame,
    targets: Sequence[ListTarget],
    stamp: Stamp,
) -> DataFrame:
    """Return all entries after the merge, with ``outcome`` and, if changed, ``previous`` content.

    Stored entries may contain any number of duplicate keys. Spark cannot split a skewed key in a
    full outer join, so this uses a lookup join for stored entries and an anti-join for new ones.
    """
    entries = add_missing_columns(
        entries.drop("outcome", "previous"), _AUDIT_COLUMN_TYPES
    )
    stored = _with_merge_keys(entries, targets)
    incoming = _with_merge_keys(feed_entries, targets)
    unmatched = materialize(
        incoming.join(stored.select(_MERGE_KEY).distinct(), _MERGE_KEY, "left_anti")
    )
    stores = dict.fromkeys(target.store for target in targets)
    insert_tasks = [
        partial(_build_inserts, unmatched, entries, store, stamp) for store in stores
    ]
    updated = _apply_changes(_classify_changes(stored, incoming, targets), stamp)
    return union_all([updated, *concurrently(entries.sparkSession, *insert_tasks)])


def build_audit_rows(merged: DataFrame, stamp: Stamp) -> DataFrame:
    """Build one audit row per change: the after image for inserts, otherwise the before image."""
    row_image = coalesce("previous", struct(*CONTENT_COLUMNS))
    changes = merged.filter("outcome <> 'KEEP'").withColumn("image", row_image)
    return changes.select(
        "entry_id",
        *IDENTITY_COLUMNS,
        "image.*",
        "outcome",
        recode("outcome", ACTION_CODES).alias("action_code"),
        lit(stamp.actor).alias("action_by"),
        timestamp_ntz_literal(stamp.at).alias("action_time"),
    )


def find_stale_details(
    entries: DataFrame, feed_entries: DataFrame, targets: Sequence[ListTarget]
) -> DataFrame:
    """Return the details that differ from the feed for live entries a sync would leave unchanged.

    A sync detects updates by version only, so these differences persist until the provider next
    updates the entity.
    """
    classified = _classify_changes(
        _with_merge_keys(entries, targets),
        _with_merge_keys(feed_entries, targets),
        targets,
    )
    unchanged = classified.filter("outcome = 'KEEP' AND wanted IS NOT NULL")
    stack_args = ", ".join(
        f"'{name}', {name}, wanted.{name}" for name in lists.DETAIL_COLUMNS
    )
    unpivot_expr = f"stack({len(lists.DETAIL_COLUMNS)}, {stack_args}) AS (detail, stored_value, feed_value)"
    return unchanged.selectExpr("entry_id", *IDENTITY_COLUMNS, unpivot_expr).filter(
        null_to_empty("stored_value") != null_to_empty("feed_value")
    )


def in_target_groups(targets: Iterable[ListTarget]) -> Column:
    """Return a predicate matching the entries in any of the target groups."""
    return reduce(or_, (target.scope for target in targets), lit(False))


def _with_merge_keys(df: DataFrame, targets: Sequence[ListTarget]) -> DataFrame:
    is_keyed_by_id_type = in_target_groups(
        target for target in targets if target.keyed_by_id_type
    )
    type_key = when(is_keyed_by_id_type, match_key("id_type")).otherwise("")
    return df.withColumns({"name_key": match_key("entry_name"), "type_key": type_key})


def _classify_changes(
    stored: DataFrame, incoming: DataFrame, targets: Sequence[ListTarget]
) -> DataFrame:
    """Add each stored entry's ``outcome``, and the matching incoming content as ``wanted``."""
    incoming_content = incoming.select(
        *_MERGE_KEY, struct(*CONTENT_COLUMNS).alias("wanted")
    )
    is_listed = col("wanted").isNotNull()
    deleted = col("deleted")
    outcome = (
        when(is_listed & (deleted == "Y"), "REVIVE")
        .when(col("wanted.updated") != col("updated"), "UPDATE")
        .when(~is_listed & in_target_groups(targets) & (deleted == "N"), "DELETE")
        .otherwise("KEEP")
    )
    joined = lookup_join(
        stored, first_per_key(incoming_content, _MERGE_KEY, "wanted"), _MERGE_KEY
    )
    return joined.withColumn("outcome", outcome).drop("name_key", "type_key")


def _apply_changes(classified: DataFrame, stamp: Stamp) -> DataFrame:
    outcome = col("outcome")
    is_changed = outcome != "KEEP"
    df = classified.withColumn("previous", when(is_changed, struct(*CONTENT_COLUMNS)))
    df = update_where(df, is_changed, stamp.columns("changed"))
    df = update_where(
        df, outcome == "DELETE", {"deleted": "Y", **stamp.columns("deleted")}
    )
    incoming_values = {name: col(f"wanted.{name}") for name in CONTENT_COLUMNS}
    assignments = {**incoming_values, "deleted_by": None, "deleted_at": None}
    return update_where(df, outcome.isin("REVIVE", "UPDATE"), assignments).drop(
        "wanted"
    )


def _build_inserts(
    unseen: DataFrame, entries: DataFrame, store: str, stamp: Stamp
) -> DataFrame:
    """Build a store's new entries, assigning IDs that follow its maximum ID across all groups."""
    in_store = col("store") == store
    new_entries = unseen.filter(in_store).select(*IDENTITY_COLUMNS, *CONTENT_COLUMNS)
    order_by = ["group_no", "entity_id", "entry_name", "id_type"]
    return assign_next_ids(
        new_entries, entries.filter(in_store), order_by, "entry_id"
    ).withColumns(
        {
            "outcome": lit("INSERT"),
            "created_by": lit(stamp.actor),
            **stamp.columns("changed"),
        }
    )
