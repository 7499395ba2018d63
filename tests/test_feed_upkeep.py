"""Tests for party sync and monthly wire totals. All customers and payments are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgersift.plans.feeds import parties, queries
from ledgersift.plans.feeds.party_sync import MASTER, RESCORING, sync_parties
from ledgersift.plans.feeds.wire_totals import (
    MONTHLY_TOTALS_TABLE,
    publish_monthly_totals,
)
from ledgersift.sources.tables import SourceTables
from ledgersift.stamp import Stamp
from tests.support import SimulatedCrash, reopen_warehouse, rows, stop_after_writing


def make_party(role, reference, deleted=False, **extra_fields) -> dict:
    return {
        "party_role": role,
        "reference": reference,
        "deleted": deleted,
        **extra_fields,
    }


def make_holder(holder_type, holder_id, status="1") -> dict:
    return {
        "origin": "CORE",
        "holder_type": holder_type,
        "holder_id": holder_id,
        "status": status,
    }


def test_sync_inserts_reactivates_and_soft_deletes_parties_in_place(
    make_tables, warehouse
):
    existing_parties = [
        make_party("BOD", "a1 ", True, flag_mask=4, subtypes="X"),
        None,
        make_party("MS", "gone", None),
    ]
    existing_parties += [
        make_party("MS", "shut"),
        make_party("LA", "lawyer"),
        make_party("OTH", " "),
        make_party("BOD", "A1"),
    ]
    holders = [make_holder("01", "A1"), make_holder("02", "shut", "9")]
    holders += [make_holder("03", "b2"), make_holder("03", "B2")]
    core_customer = {
        "customer_seq": 1,
        "source_system": "CORE",
        "customer_id": "C1",
        "holders": holders,
    }
    tables = make_tables(
        core_customer=[core_customer],
        customer_master=[
            {"customer_key": "k1", "customer_no": "c1 ", "parties": existing_parties},
            {"customer_key": "k2", "customer_no": "C1"},
            {
                "customer_key": "k3",
                "customer_no": "other",
                "parties": [make_party("MS", "stays")],
            },
        ],
    )
    with stop_after_writing(RESCORING), pytest.raises(SimulatedCrash):
        sync_parties(tables, warehouse, Stamp())
    assert rows(
        sync_parties(tables, warehouse := reopen_warehouse(warehouse), Stamp())
    ) == [
        ("k1", None, "APP", "B2", None, False, "INSERT"),
        ("k1", 1, "BOD", "A1", 4, False, "REVIVE"),
        ("k1", 2, None, None, None, None, "KEEP"),
        ("k1", 3, "MS", "GONE", None, True, "DELETE"),
        ("k1", 4, "MS", "SHUT", None, True, "DELETE"),
        ("k1", 5, "LA", "LAWYER", None, False, "KEEP"),
        ("k1", 6, "OTH", "", None, False, "KEEP"),
        ("k1", 7, "BOD", "A1", None, False, "KEEP"),
        ("k2", None, "APP", "B2", None, False, "INSERT"),
        ("k2", None, "BOD", "A1", None, False, "INSERT"),
        ("k3", 1, "MS", "STAYS", None, False, "KEEP"),
    ]
    synced_parties = dict(rows(warehouse.read(MASTER), "customer_key", "parties"))["k1"]
    assert synced_parties[:2] == [("BOD", "a1 ", 4, False, "X"), None]
    assert synced_parties[len(existing_parties) :] == [("APP", "B2", None, False, None)]
    counts = rows(
        warehouse.read(RESCORING), "customer_key", "inserted", "revived", "deleted"
    )
    assert counts == [("k1", 1, 1, 2), ("k2", 2, 0, 0)]


def test_sync_is_idempotent_clears_stale_parties_and_preserves_other_columns(
    spark, any_dir, warehouse
):
    tables = SourceTables(spark, any_dir)
    sync_parties(tables, warehouse, Stamp())
    rescore_count = warehouse.read(RESCORING).count()
    assert (
        sync_parties(tables, warehouse, Stamp()).filter("outcome <> 'KEEP'").isEmpty()
    )
    assert warehouse.read(RESCORING).count() == rescore_count > 0

    master_df = warehouse.read(MASTER)
    feed_df = queries.shareholder_feed(spark, any_dir)
    assert parties.find_stale_parties(
        master_df, tables["core_customer"], feed_df
    ).isEmpty()
    assert rows(master_df.drop("parties")) == rows(tables[MASTER].drop("parties"))


def make_wire(
    txn_id, kind, amount, txn_date="20260630", customer="C1", banks=("BANKSG", "BANKSG")
) -> dict:
    return {
        **{
            "txn_id": txn_id,
            "kind": kind,
            "record_type": "M",
            "status": "OK",
            "txn_date": txn_date,
        },
        **{"customer_id": customer, "amount": amount and Decimal(amount)},
        **dict(zip(["ordering_bic", "beneficiary_bic"], banks)),
    }


def test_monthly_totals_deduplicate_wires(make_tables, warehouse):
    wires = [make_wire(1, "WIRE_IN", 10)] * 2 + [make_wire(2, "WIRE_IN", None)]
    wires += [make_wire(3, "WIRE_OUT", 7, banks=("BANKSG", "BANKJP"))]
    wires += [make_wire(4, "WIRE_OUT", 2, banks=("BANKS", "BANKS"))]
    wires += [
        make_wire(5, "WIRE_IN", 1, "20260231"),
        *[make_wire(6, "WIRE_IN", 1, customer=" ")] * 2,
    ]
    assert publish_monthly_totals(make_tables(core_txn=wires), warehouse) == 2
    overall = 19, 10, 9, 4, 2, 2, 2, 10, 2, 10, 10, 7
    domestic = 10, 10, 0, 2, 2, 0, 10, 10, None, 10, 10, None
    foreign = 9, 0, 9, 2, 0, 2, 2, None, 2, 7, None, 7
    assert rows(warehouse.read(MONTHLY_TOTALS_TABLE)) == [
        ("C1", "202606", *overall, *domestic, *foreign)
    ]


def test_rerun_overwrites_only_months_in_input(make_tables, warehouse):
    may_wire = make_wire(1, "WIRE_IN", 5, "20260531")
    june_wire = make_wire(2, "WIRE_IN", 6)
    for wires in (
        [],
        [may_wire, june_wire],
        [june_wire, make_wire(3, "WIRE_OUT", 1)],
        [],
    ):
        assert publish_monthly_totals(make_tables(core_txn=wires), warehouse) == 0
    totals = rows(warehouse.read(MONTHLY_TOTALS_TABLE), "yyyymm", "total_amt")
    assert totals == [("202605", 5), ("202606", 7)]
