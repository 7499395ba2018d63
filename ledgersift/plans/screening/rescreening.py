"""Sync the watchlists and report the customer matches that the sync raised or cleared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from ledgersift.operators.rows import union_all
from ledgersift.operators.similarity import SPELLING_TOLERANCE, Tolerance
from ledgersift.plans.screening.names import (
    get_listed_names,
    name_matches,
    get_party_names,
)
from ledgersift.plans.watchlist.sync import (
    ListTarget,
    read_current_entries,
    in_target_groups,
    write_sync,
)
from ledgersift.runtime import concurrently, materialize
from ledgersift.sources.codebook import CodeBook
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse
from ledgersift.stamp import Stamp

CHANGED_MATCHES_TABLE = "changed_matches"

_CHANGED_MATCH_COLUMNS = (
    "customer_seq origin party_name listed_name change typos entries entity_id".split()
)


def sync_and_screen(
    tables: SourceTables,
    warehouse: Warehouse,
    targets: Sequence[ListTarget],
    stamp: Stamp,
    allow_empty: bool = False,
    tolerance: Tolerance = SPELLING_TOLERANCE,
) -> DataFrame:
    """Sync the lists and return the matches that exist only before or only after the sync.

    Screening reads back the entries that the sync wrote. The changed matches are appended with the
    run's audit stamp in the same publication, so an interrupted run cannot publish a listed name
    without its alerts.
    """
    tables.check("core_customer", "customer_alias")
    before = read_current_entries(tables, warehouse)
    party_names = get_party_names(
        tables["core_customer"], tables["customer_alias"], tolerance
    )
    with warehouse.publish() as publication:
        sync_result, parties = concurrently(
            tables.spark,
            lambda: write_sync(
                tables, warehouse, publication, targets, stamp, allow_empty
            ),
            lambda: materialize(party_names),
        )
        in_scope = in_target_groups(targets).eqNullSafe(True)
        after = union_all([sync_result.rows.filter(in_scope), before.filter(~in_scope)])
        changed_names = materialize(
            diff_listed_names(before, after, tables.codes, tolerance)
        )
        matches = name_matches(parties, changed_names, tables.codes, tolerance).select(
            _CHANGED_MATCH_COLUMNS
        )
        write_result = publication.append(
            CHANGED_MATCHES_TABLE, matches.withColumns(stamp.columns("screened"))
        )
    return write_result.rows.select(_CHANGED_MATCH_COLUMNS)


def diff_listed_names(
    before: DataFrame, after: DataFrame, codes: CodeBook, tolerance: Tolerance
) -> DataFrame:
    """Return the listed names found in only one of two snapshots, marked RAISED or CLEARED.

    A name present in both snapshots has the same matches in each, so it needs no rescreening.
    """
    snapshot_names = union_all(
        get_listed_names(entries, codes, tolerance).withColumn("change", lit(change))
        for change, entries in (("CLEARED", before), ("RAISED", after))
    )
    change_details = F.min(struct("change", "entries", "entity_id")).alias("facts")
    name_counts = snapshot_names.groupBy("listed_name").agg(
        change_details, count("*").alias("states")
    )
    return name_counts.filter("states = 1").select("listed_name", "facts.*")
