"""All names and numbers in these tests are synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime

import pytest

from ledgersift.plans.watchlist import directory, lists, manual, sync
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse
from ledgersift.stamp import Stamp
from tests.support import (
    SimulatedCrash,
    code,
    collect_as_dict,
    reopen_warehouse,
    rows,
    stop_after_writing,
)

PRIMARY_TARGETS = sync.build_list_targets({"primary": ("GLOBAL", 1)})
MONDAY = Stamp("first", datetime(2026, 6, 29))
TUESDAY = Stamp("second", datetime(2026, 6, 30))


def alias(name, updated="2", **overrides):
    return {"alias_name": name, "updated": updated, "property_bits": 1, **overrides}


def make_entry(entry_id, name, updated="2", deleted="N", **overrides):
    defaults = {"store": "GLOBAL", "group_no": 1, "entity_id": 1, "address": "old"}
    entry_fields = {
        "entry_id": entry_id,
        "entry_name": name,
        "updated": updated,
        "deleted": deleted,
    }
    return defaults | entry_fields | overrides


def make_feed_records(*names):
    address = {"seq": 1, "deleted": False, "address": "new"}
    return [
        {
            "entity_id": 1,
            "aliases": [alias(name) for name in names],
            "addresses": [address],
        }
    ]


@pytest.fixture(scope="module")
def tables(make_tables):
    return make_tables(
        feed_entity=make_feed_records(
            "Added", "Revived", "Newer", "Older", "Same", "Unversioned"
        ),
        list_entry=[
            make_entry(1, "Revived", deleted="Y"),
            make_entry(2, "newer  ", updated="1"),
            make_entry(3, "NEWER", updated="1"),
            make_entry(4, "Older", updated="3"),
            make_entry(5, "Same"),
            make_entry(6, "Unversioned", updated=None),
            make_entry(7, "Dropped"),
            make_entry(8, "Long gone", deleted="Y"),
            make_entry(50, "Dropped", group_no=3),
            make_entry(99, "Added", store="BRANCH"),
        ],
    )


@pytest.fixture(scope="module")
def synced(spark, tables):
    warehouse = Warehouse.scratch(spark)
    change_counts = sync.run_sync(tables, warehouse, PRIMARY_TARGETS, MONDAY)
    assert change_counts == {"INSERT": 1, "REVIVE": 1, "UPDATE": 3, "DELETE": 1}
    return warehouse


def test_sync_applies_expected_outcome_to_each_entry(synced):
    columns = ["entry_id", "entry_name", "outcome", "deleted", "address", "changed_by"]
    assert rows(synced.read(sync.ENTRIES), *columns) == [
        (1, "Revived", "REVIVE", "N", "new", "first"),
        (2, "newer  ", "UPDATE", "N", "new", "first"),
        (3, "NEWER", "UPDATE", "N", "new", "first"),
        (4, "Older", "UPDATE", "N", "new", "first"),
        (5, "Same", "KEEP", "N", "old", None),
        (6, "Unversioned", "KEEP", "N", "old", None),
        (7, "Dropped", "DELETE", "Y", "old", "first"),
        (8, "Long gone", "KEEP", "Y", "old", None),
        (50, "Dropped", "KEEP", "N", "old", None),
        (51, "Added", "INSERT", "N", "new", "first"),
        (99, "Added", "KEEP", "N", "old", None),
    ]


def test_audit_records_new_values_for_inserts_and_previous_values_otherwise(synced):
    assert rows(
        synced.read(sync.AUDIT), "entry_id", "action_code", "deleted", "address"
    ) == [
        (1, "01", "Y", "old"),
        (2, "02", "N", "old"),
        (3, "02", "N", "old"),
        (4, "02", "N", "old"),
        (7, "03", "N", "old"),
        (51, "01", "N", "new"),
    ]


def test_sync_recovers_from_crash_and_undelete_clears_deletion_audit_fields(
    tables, make_tables, synced, warehouse
):
    with pytest.raises(SimulatedCrash), stop_after_writing(sync.AUDIT):
        sync.run_sync(tables, warehouse, PRIMARY_TARGETS, MONDAY)
    warehouse = reopen_warehouse(warehouse)
    assert not warehouse.has(sync.ENTRIES)
    sync.run_sync(tables, warehouse, PRIMARY_TARGETS, MONDAY)
    assert rows(warehouse.read(sync.AUDIT)) == rows(synced.read(sync.AUDIT))

    def read_audit_fields():
        entry_df = warehouse.read(sync.ENTRIES).filter("entry_id = 7")
        return rows(entry_df, "deleted_by", "deleted_at", "changed_at")

    assert read_audit_fields() == [("first", MONDAY.at, MONDAY.at)]
    sync.run_sync(
        make_tables(feed_entity=make_feed_records("Dropped")),
        warehouse,
        PRIMARY_TARGETS,
        TUESDAY,
    )
    assert read_audit_fields() == [(None, None, TUESDAY.at)]


def test_syncing_empty_list_requires_allow_empty(make_tables, warehouse):
    tables = make_tables(list_entry=[make_entry(1, "Anyone")])
    with pytest.raises(sync.EmptyListError, match="GLOBAL group 1"):
        sync.run_sync(tables, warehouse, PRIMARY_TARGETS, MONDAY)
    assert (
        sync.run_sync(tables, warehouse, PRIMARY_TARGETS, MONDAY, allow_empty=True)[
            "DELETE"
        ]
        == 1
    )


@pytest.mark.parametrize(
    "profile",
    [
        {"unheard_of": ("GLOBAL", 1)},
        {"primary": ("INCOMING", 1)},
        {"primary": ("GLOBAL", 1), "ownership": ("GLOBAL", 1)},
    ],
)
def test_invalid_profile_is_rejected(profile):
    with pytest.raises(ValueError):
        sync.build_list_targets(profile)


def test_sync_is_idempotent_and_ids_stay_unique(spark, awkward_dir, warehouse):
    tables = SourceTables(spark, awkward_dir)
    targets = sync.build_list_targets(sync.HEAD_OFFICE_PROFILE)
    initial_change_counts = sync.run_sync(tables, warehouse, targets, MONDAY)
    initial_rows = rows(warehouse.read(sync.ENTRIES).drop("outcome", "previous"))
    assert not any(sync.run_sync(tables, warehouse, targets, TUESDAY).values())
    entries_df = warehouse.read(sync.ENTRIES)
    assert rows(entries_df.drop("outcome", "previous")) == initial_rows
    assert warehouse.read(sync.AUDIT).count() == sum(initial_change_counts.values())
    assert len(set(rows(entries_df, "store", "entry_id"))) == len(initial_rows)


def test_details_use_lowest_seq_non_deleted_item_and_are_truncated(make_tables):
    entity = {
        "entity_id": 1,
        "aliases": [
            alias("acme ", "3"),
            alias("Acme", "1"),
            alias("Weak", property_bits=2),
        ],
        "addresses": [
            {"seq": None, "deleted": False, "city": "unnumbered"},
            {"seq": 1, "deleted": True, "city": "deleted"},
            {"seq": 2, "deleted": False, "city": "c" * 101},
            {"seq": 2, "deleted": False, "city": "listed later"},
        ],
        "identifiers": [
            {"seq": 1, "deleted": False, "id_type": "Passport", "id_number": "7" * 45}
        ],
    }
    tables = make_tables(
        feed_entity=[entity], code_lookup=[code("SETTING", "OTHER_ID_CODE", "9")]
    )
    entries_df = lists.primary_list(tables["feed_entity"], tables.codes)
    assert rows(entries_df) == [
        (1, "Acme", "3", None, "c" * 100, None, "9", "7" * 44, None)
    ]


def test_ownership_list_handles_citation_overflow_and_dash_normalization(make_tables):
    def make_owned_entity(entity_id, category, citations_length):
        return {
            "entity_id": entity_id,
            "status": "Active",
            "aliases": [alias("Name"), alias("名", subtype="OSN")],
            "categories": [{"level_3": category, "deleted": False}] * 2,
            "list_refs": ["r" * (citations_length - 2), None, "r"],
        }

    tables = make_tables(
        feed_entity=[
            make_owned_entity(1, "A - Owned", 399),
            make_owned_entity(2, "A - Owned", 400),
            make_owned_entity(3, "A – Owned", 3),
        ],
        code_lookup=[code("OWNERSHIP_CATEGORY", "A - Owned")],
    )
    exact_matches = {1: "r" * 397 + ";r", 2: lists.CITATIONS_OVERFLOW_MESSAGE}
    for normalize_dashes, expected in (
        (False, exact_matches),
        (True, exact_matches | {3: "r;r"}),
    ):
        entries_df = lists.ownership_list(
            tables["feed_entity"], tables.codes, normalize_dashes
        )
        assert collect_as_dict(entries_df, "entity_id", "address") == expected


def test_find_entries_filters_by_group_name_or_entity_and_sorts_by_description(
    make_tables,
):
    tables = make_tables(
        list_entry=[
            make_entry(1, "Acme "),
            make_entry(2, "ignored", group_no=2, country="XQ", entity_id=7),
            make_entry(3, "acme", group_no=3),
            make_entry(4, "acme", group_no=4),
        ],
        code_lookup=[
            code("GLOBAL_GROUP", "1", "Zulu"),
            code("GLOBAL_GROUP", "2", "Alpha", kind="2"),
            code("GLOBAL_GROUP", "3"),
        ],
    )

    def find_entry_ids(**filters):
        entries_df = directory.find_entries(
            tables["list_entry"], tables.codes, **filters
        )
        return [row.entry_id for row in entries_df.collect()]

    assert find_entry_ids() == [3, 2, 1]
    assert find_entry_ids(name="ACME  ") == [3, 1]
    assert (
        find_entry_ids(name="xq")
        == find_entry_ids(entity_id=7)
        == find_entry_ids(group_no=2)
        == [2]
    )


def write_watchlist_csv(path, header, *records):
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.DictWriter(file, header, quoting=csv.QUOTE_ALL)
        writer.writeheader()
        writer.writerows(records)


def test_manual_list_import_parses_birth_dates(tmp_path, warehouse):
    person = {
        "source": "MANUAL",
        "entry_name": "Lee, Al",
        "native_name": "李",
        "dob": "19800229",
    }
    write_watchlist_csv(tmp_path / "a.csv", manual.MANUAL_LIST_FIELDS, person, person)
    write_watchlist_csv(
        tmp_path / "b.csv",
        manual.MANUAL_LIST_FIELDS,
        {"source": "MANUAL", "dob": "1980"},
    )
    load = manual.import_manual_list(warehouse, f"{tmp_path}/*.csv")
    assert rows(load.rows, "source", "entry_name", "native_name", "dob") == [
        ("MANUAL", None, None, None),
        *[("MANUAL", "Lee, Al", "李", date(1980, 2, 29))] * 2,
    ]


@pytest.mark.parametrize(
    "header", [manual.MANUAL_LIST_FIELDS[::-1], manual.MANUAL_LIST_FIELDS[:-1]]
)
def test_invalid_header_in_one_file_aborts_entire_import(tmp_path, warehouse, header):
    write_watchlist_csv(
        tmp_path / "good.csv", manual.MANUAL_LIST_FIELDS, {"source": "MANUAL"}
    )
    write_watchlist_csv(tmp_path / "wrong.csv", header, {"source": "MANUAL"})
    with pytest.raises(Exception, match="wrong.csv"):
        manual.import_manual_list(warehouse, f"{tmp_path}/*.csv")
    assert reopen_warehouse(warehouse).version == 0


def test_subsequent_sync_writes_only_target_groups(make_tables, warehouse):
    entity = {
        "entity_id": 1,
        "aliases": [{"alias_name": "Made Up", "property_bits": 1}],
    }
    groups = [("GLOBAL", 1), ("GLOBAL", None), ("BRANCH", 5), *[("GLOBAL", 9)] * 50]
    existing_entries = [
        {"entry_id": n, "store": s, "group_no": g} for n, (s, g) in enumerate(groups)
    ]
    tables = make_tables(feed_entity=[entity], list_entry=existing_entries)

    def sync_and_count(store: str, group_no: int) -> int:
        targets = sync.build_list_targets({"primary": (store, group_no)})
        with warehouse.publish() as transaction:
            return sync.write_sync(
                tables, warehouse, transaction, targets, Stamp(), False
            ).count

    assert [
        sync_and_count("GLOBAL", 1),
        sync_and_count("BRANCH", 5),
        sync_and_count("GLOBAL", 1),
    ] == [54, 55, 2]
    group_counts_df = (
        reopen_warehouse(warehouse)
        .read(sync.ENTRIES)
        .groupBy("store", "group_no")
        .count()
    )
    assert collect_as_dict(group_counts_df, "group_no", "count") == {
        None: 1,
        1: 2,
        5: 2,
        9: 50,
    }
