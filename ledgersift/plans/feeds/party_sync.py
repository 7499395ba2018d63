"""Sync the related parties of monitored customers with the core system.

The shareholder feed is upsert-only, so a former owner would count towards a customer's risk
indefinitely. This job also soft-deletes and restores parties, and queues customers for rescoring.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from ledgersift.functions.text import has_text, match_key, number_key
from ledgersift.operators.joins import anti_join, flag_present, semi_join, tiled_join
from ledgersift.plans.feeds.parties import OTHER_PARTY, PARTY_TYPES, shareholder_feed
from ledgersift.runtime import concurrently, materialize
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse
from ledgersift.stamp import Stamp

MASTER = "customer_master"
RESCORING = "customers_to_rescore"
# Maps each change type to its count column in the rescoring table.
CHANGE_METRIC_NAMES = {"INSERT": "inserted", "REVIVE": "revived", "DELETE": "deleted"}

_PARTY_KEY = ["party_role", "reference"]


def sync_parties(tables: SourceTables, warehouse: Warehouse, stamp: Stamp) -> DataFrame:
    """Publish the synced master and return every party with its ``outcome``.

    Subsequent runs start from the published master. Customers with a changed party are appended to
    the rescoring table in the same commit, so an interrupted or repeated run neither loses nor
    duplicates rows.
    """
    tables.check(MASTER, "core_customer")
    master = warehouse.read(MASTER) if warehouse.has(MASTER) else tables[MASTER]
    customers = tables["core_customer"]
    shareholders = shareholder_feed(customers, stamp.at.date())
    outcomes = materialize(compute_party_outcomes(master, customers, shareholders))

    counts = (
        count_if(col("outcome") == kind).alias(name)
        for kind, name in CHANGE_METRIC_NAMES.items()
    )
    changed_customers = (
        outcomes.filter("outcome <> 'KEEP'").groupBy("customer_key").agg(*counts)
    )
    revised_parties = semi_join(outcomes, changed_customers, "customer_key")
    with warehouse.publish() as publication:
        concurrently(
            tables.spark,
            partial(
                publication.replace,
                MASTER,
                _apply_party_changes(master, revised_parties),
            ),
            partial(
                publication.append,
                RESCORING,
                changed_customers.withColumns(stamp.columns("synced")),
            ),
        )
    party_cols = (
        "party.party_role",
        match_key("party.reference").alias("reference"),
        "party.flag_mask",
    )
    return outcomes.select(
        "customer_key", "party_no", *party_cols, "party.deleted", "outcome"
    )


def compute_party_outcomes(
    master: DataFrame, customers: DataFrame, shareholders: DataFrame
) -> DataFrame:
    """Return the target state of each ``party`` with its ``customer_key``, ``party_no`` and ``outcome``.

    Only parties of core-system customers are synced, and only if they have a reference and a role
    that the feed delivers. All others get the outcome KEEP. Inserted parties have a null ``party_no``.
    """
    core_customers = customers.filter("source_system = 'CORE'").withColumn(
        "number", match_key("customer_id")
    )
    keyed_master = master.select(
        "customer_key", "parties", number_key("customer_no").alias("number")
    )
    owners = flag_present(keyed_master, core_customers, "number", "synced")
    upstream_parties = materialize(
        shareholders.filter("status = 'O'")
        .select(number_key("customer_id"), "party_type", number_key("party_id"))
        .toDF("number", *_PARTY_KEY)
        .dropna()
        .distinct()
    )

    exploded = owners.selectExpr(
        "customer_key", "number", "synced", "posexplode(parties) (at, party)"
    )
    existing_parties = exploded.select(
        "*", "party.party_role", match_key("party.reference").alias("reference")
    )
    has_feed_role = col("party_role").isin(*PARTY_TYPES.values(), OTHER_PARTY)
    is_managed = col("synced") & has_feed_role & has_text("reference")
    is_open = col("is_open")
    needs_update = is_managed & (is_open == expr("party.deleted IS TRUE"))
    updated_party = col("party").withField("deleted", ~is_open)
    outcomes = flag_present(
        existing_parties, upstream_parties, ["number", *_PARTY_KEY], "is_open"
    ).select(
        "customer_key",
        (col("at") + 1).alias("party_no"),
        when(needs_update, updated_party).otherwise(col("party")).alias("party"),
        when(needs_update & is_open, "REVIVE")
        .when(needs_update, "DELETE")
        .otherwise("KEEP")
        .alias("outcome"),
    )

    synced_owners = owners.filter("synced").select("customer_key", "number")
    expected_parties = tiled_join(
        synced_owners, upstream_parties, "number", "customer_key", "reference"
    )
    missing_parties = anti_join(
        expected_parties, existing_parties, ["customer_key", *_PARTY_KEY]
    )
    field_values = {name: col(name) for name in _PARTY_KEY} | {"deleted": False}
    fields = (
        lit(field_values.get(name)).alias(name)
        for name in outcomes.schema["party"].dataType.names
    )
    insert_cols = lit(None), struct(*fields), lit("INSERT")
    return outcomes.union(missing_parties.select("customer_key", *insert_cols))


def _apply_party_changes(master: DataFrame, revised_parties: DataFrame) -> DataFrame:
    """Rebuild ``parties`` for changed customers only, preserving order and appending new parties."""
    sorted_parties = sort_array(
        collect_list(struct(isnull("party_no"), "party_no", "party"))
    )
    party_arrays = revised_parties.groupBy("customer_key").agg(
        sorted_parties["party"].alias("revised")
    )
    joined = master.join(party_arrays, "customer_key", "left")
    return joined.withColumn("parties", coalesce("revised", "parties")).select(
        master.columns
    )
