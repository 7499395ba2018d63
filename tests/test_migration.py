"""Tests for the customer migration. All customer data is synthetic."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id

from ledgersift.functions.text import surrogate_key
from ledgersift.operators.rows import create_literal_df
from ledgersift.plans.migration import (
    audits,
    customers,
    history,
    queries,
    rollback,
    steps,
)
from ledgersift.plans.migration.context import Migration, MigrationOptions
from ledgersift.plans.migration.modules import MODULES, RUN_LOG_TABLE, run_module
from ledgersift.plans.migration.rollback import CUSTOMER_TABLES, roll_back
from ledgersift.sources.schemas import SchemaMismatchError
from ledgersift.sources.tables import SourceTables
from ledgersift.sqltext import load_sql
from ledgersift.stamp import Stamp
from tests.comparison import to_row_multiset, run_sql
from tests.support import (
    SimulatedCrash,
    code,
    folders_scanned,
    collect_as_dict,
    get_executed_plan,
    rows,
    settings,
    stop_after_writing,
)

OPTIONS = MigrationOptions(prefix="Z", stamp=Stamp("merger", datetime(2026, 7, 1, 3)))
DECEMBER = date(2026, 12, 1)
AUGUST = date(2026, 8, 1)


def make_xref_rows(*mappings):
    fields = ("source_no", "target_no", "flag")
    return [
        {"xref_id": index, "kind": "CUSTOMER", **dict(zip(fields, values, strict=True))}
        for index, values in enumerate(mappings)
    ]


def make_rating(level, score=None, **extra_fields):
    return {"risk_level": level, "risk_score": score and Decimal(score), **extra_fields}


def make_monthly_fact(bank, key, month):
    return {
        "bank": bank,
        "customer_key": key,
        "record_type": "WIRE MTHLY FACT",
        "yyyymm": month,
    }


def test_resolve_customers_covers_every_action(make_tables):
    expected = {
        "folds ": ("UPDATE", "OLD"),
        "renumbered": ("INSERT", "NEW"),
        "folds late": ("UPDATE2", "NEW"),
        "folds into nobody": ("SKIPPED", "NOBODY"),
        "unmapped": ("INSERT", "UNMAPPED"),
        "old": ("TAKEN", "OLD"),
        "claimed": ("CLAIMED", "CLAIMED"),
        "claims": ("INSERT", "CLAIMED"),
        "unflagged": ("SKIPPED", "ELSEWHERE"),
        "contests": ("INSERT", "UNFLAGGED"),
        " ": ("SKIPPED", None),
    }
    tables = make_tables(
        customer_buffer=[{"source_key": no, "customer_no": no} for no in expected] * 2
        + [{}],
        customer_master=[
            {"customer_key": key, "customer_no": "Old "} for key in ("K2", "K1")
        ],
        key_xref=make_xref_rows(
            ("FOLDS", "old", "1"),
            ("folds", "a later mapping", "2"),
            ("renumbered", "new", "2"),
            ("folds late", "new", "1"),
            ("folds into nobody", "nobody", "1"),
            ("claims", "claimed", "3"),
            ("unflagged", "elsewhere", None),
            ("contests", "unflagged", "2"),
            ("not staged", "unmapped", "2"),
        ),
    )
    inputs = tables["customer_buffer"], tables["key_xref"], tables["customer_master"]
    actual = {
        row.source_key: row
        for row in customers.resolve_customers(*inputs, "wave").collect()
    }
    assert {key: (row.action, row.target_no) for key, row in actual.items()} == expected
    assert (actual["folds "].master_key, actual["old"].master_key) == ("K1", None)
    assert (
        actual["renumbered"].new_key
        == actual["folds late"].new_key
        != actual["unmapped"].new_key
    )


@pytest.fixture(scope="module")
def tables(make_tables):
    """Source tables: SHARED merges into master row K, FRESH is new, BYSTANDER is unaffected."""
    director = {
        "party_role": "BOD",
        "reference": "d1 ",
        "flag_mask": 1,
        "deleted": False,
    }
    other_party = {"party_role": "OTH", "reference": "o1", "subtypes": "a|b"}
    case = {"family": "PERIODIC", "flag_mask": 64}
    master_fields = {
        "risk_level": "M",
        "risk_score": Decimal(50),
        "restricted": "N",
        "answer": False,
        "ext": {"flag_mask": 1},
        "reviews": [{"review_date": DECEMBER, "status": "P"}],
        "cases": [case | {"status": 3}, case | {"status": 1}],
        "parties": [director],
    }
    high_rating = make_rating(
        "H", 40, review_date="2026-08-01", flag_mask=2, restricted=True, answer=True
    )
    return make_tables(
        customer_master=[
            {"customer_key": "K", "customer_no": "T1", **master_fields},
            {"customer_key": "BYSTANDER", "customer_no": "T2", **master_fields},
        ],
        customer_buffer=[
            {
                "source_key": "SHARED",
                "customer_no": "S1",
                "risks": [
                    high_rating,
                    make_rating("L", 90, review_date="2026-07-01", flag_mask=10),
                ],
                "parties": [director | {"reference": "D1", "flag_mask": 4}],
            },
            {
                "source_key": "FRESH",
                "customer_no": "S2",
                "products": "P1|P2",
                "purposes": "U1",
                "risks": [make_rating("L", 10, review_date="2026-12-01", answer=True)],
                "accounts": [{"account_no": "7", "expected_count": 5}],
                "parties": [other_party],
            },
            {"source_key": "CLASHES", "customer_no": "T2"},
        ],
        key_xref=make_xref_rows(("S1", "T1", "1")),
        txn_history=[
            make_monthly_fact("TARGET", "K", "202601"),
            *(
                make_monthly_fact("SOURCE", "SHARED", month)
                for month in ("202601", "202602", None)
            ),
            *[make_monthly_fact("SOURCE", "FRESH", "202601")] * 2,
        ],
        list_entry=[
            {"entry_id": 1, "store": "INCOMING", "group_no": 9, "country": "XQ"}
        ],
        code_lookup=[
            code("BRANCH_GROUP", "4"),
            code("INCOMING_GROUP", "9", "Embargo", kind="2"),
            code("SCREEN_POINT", "NAME", kind="CUSTOMER", group_nos=[4]),
            code("WIRE_LIST", "4", kind="Y", version_no=2),
            code("WIRE_RULE", "1", "retired", version_no=1),
            code("WIRE_RULE", "2", "current", version_no=2),
        ],
    )


@pytest.fixture(scope="module")
def migrated(tables, tmp_path_factory):
    run = Migration(tables, tmp_path_factory.mktemp("target"), OPTIONS)
    assert all(run_module(run, module) for module in MODULES)
    return run


def read_target_rows(run, table, *columns):
    """Return the given columns of a target table, with the customer number first in each row."""
    numbers_df = run.target.read("customers").selectExpr(
        "customer_key", "customer_no AS number"
    )
    return rows(
        run.target.read(table).join(numbers_df, "customer_key", "left"),
        "number",
        *columns,
    )


def test_customers_and_accounts_are_added(migrated):
    assert read_target_rows(migrated, "profiles") == [("S2",), ("T1",), ("T2",)]
    assert read_target_rows(migrated, "customer_numbers") == [("S2",), ("T1",), ("T2",)]
    assert read_target_rows(migrated, "products", "code") == [
        ("S2", "P1"),
        ("S2", "P2"),
    ]
    assert read_target_rows(migrated, "purposes", "code") == [("S2", "U1")]
    assert read_target_rows(migrated, "accounts", "account_no") == [("S2", "Z7")]
    assert read_target_rows(migrated, "expected_activity", "expected_count") == [
        ("S2", 5)
    ]
    exceptions = migrated.target.read("exceptions")
    assert rows(exceptions, "source_key", "action") == [("CLASHES", "TAKEN")]


def test_history_load_skips_only_rows_already_in_target(migrated):
    assert read_target_rows(migrated, "monthly_facts", "yyyymm") == [
        *[("S2", "202601")] * 2,
        ("T1", None),
        ("T1", "202601"),
        ("T1", "202602"),
    ]


def test_rating_merge_takes_max_level_and_max_score_independently(migrated):
    assert read_target_rows(
        migrated, "customers", "risk_level", "risk_score", "restricted"
    ) == [
        ("S2", "L", 10, None),
        ("T1", "H", 90, "Y"),
        ("T2", "M", 50, "N"),
    ]
    assert read_target_rows(migrated, "extensions", "flag_mask") == [
        ("S2", 0),
        ("T1", 11),
        ("T2", 1),
    ]
    assert read_target_rows(migrated, "answers", "answer") == [
        ("S2", True),
        ("T1", True),
        ("T2", False),
    ]


def test_only_open_cases_of_changed_customers_are_updated(migrated):
    assert read_target_rows(migrated, "cases", "status", "flag_mask", "rescore") == [
        ("T1", 1, 75, "C"),
        ("T1", 3, 64, None),
        ("T2", 1, 64, None),
        ("T2", 3, 64, None),
    ]


def test_reviews_are_created_or_rescheduled_earlier_by_higher_rating(migrated):
    assert read_target_rows(
        migrated, "reviews", "review_date", "status", "changed_by"
    ) == [
        ("S2", DECEMBER, "P", "merger"),
        ("T1", AUGUST, "P", "merger"),
        ("T1", DECEMBER, "L", "merger"),
        ("T2", DECEMBER, "P", None),
    ]


def test_party_merge_preserves_existing_reference_format(migrated):
    assert read_target_rows(
        migrated, "parties", "reference", "flag_mask", "created_at"
    ) == [
        ("S2", "O1", 0, OPTIONS.stamp.at),
        ("T1", "d1 ", 5, None),
        ("T2", "d1 ", 1, None),
    ]
    assert read_target_rows(migrated, "party_subtypes", "subtype") == [
        ("S2", "A"),
        ("S2", "B"),
    ]


def test_migrated_watchlists_are_disabled(migrated):
    read = migrated.target.read
    assert rows(read("list_groups"), "group_no", "description") == [
        (4, None),
        (5, "ZEmbargo"),
    ]
    assert rows(read("list_entries"), "group_no", "destination") == [(5, "COUNTRY")]
    assert rows(read("live_settings"), "group_no") == [(4,), (5,)]
    assert rows(read("pending_settings")) == [("NAME", 5, "CUSTOMER", False, 7, 0, 0)]
    assert rows(read("settings_history"), "group_no", "action_code") == [(5, "01")]
    assert rows(read("wire_lists")) == [(3, "4", True), (3, "5", False)]
    assert rows(read("wire_list_history"), "item_kind") == [
        ("NEW_LIST",),
        ("OLD_LIST",),
    ]
    assert rows(read("pending_wire_lists")) == [(3, "5", False)]
    assert rows(read("wire_rules")) == [(1, "retired"), (2, "current"), (3, "current")]


def test_rerunning_completed_migration_is_noop(tables, migrated):
    rerun = Migration(tables, migrated.target.root, OPTIONS)
    assert all(run_module(rerun, module) for module in MODULES)
    rerun.apply(steps.add_accounts, steps.add_monthly_facts)
    assert rerun.target.version == migrated.target.version


def test_risk_merge_is_idempotent_across_waves(tables, migrated, tmp_path):
    root = shutil.copytree(migrated.target.root, tmp_path / "target")
    second_wave = Migration(tables, root, MigrationOptions("wave-2"))
    second_wave.apply(steps.match_customers)
    actions = collect_as_dict(second_wave.recorded("decisions"), "source_key", "action")
    assert actions == {"SHARED": "UPDATE", "FRESH": "TAKEN", "CLASHES": "TAKEN"}
    assert run_module(second_wave, "CUST_NP") and run_module(second_wave, "RP_NP")
    for (
        table
    ) in "customers extensions answers cases reviews parties party_subtypes".split():
        assert rows(second_wave.target.read(table)) == rows(
            migrated.target.read(table)
        ), table


def test_interrupted_run_resumes_and_can_be_rolled_back(tables, migrated, tmp_path):
    for module, table in (
        ("CIF", "profiles"),
        ("TRXN", "transactions"),
        ("CUST_NP", "cases"),
    ):
        with pytest.raises(SimulatedCrash), stop_after_writing(table):
            run_module(Migration(tables, tmp_path, OPTIONS), module)
        assert run_module(Migration(tables, tmp_path, OPTIONS), module)
    run = Migration(tables, tmp_path, OPTIONS)
    assert run_module(run, "ACCT") and run_module(run, "RP_NP")
    assert rows(
        run.target.read(RUN_LOG_TABLE), "step", "module", "error_flag", "row_count"
    )[:4] == [
        (1, "CIF", "Y", 0),
        (2, "CIF", "N", 2),
        (3, "TRXN", "Y", 0),
        (4, "TRXN", "N", 4),
    ]
    baseline = {
        table: migrated.target.read(table) for table in [*CUSTOMER_TABLES, "cases"]
    }
    for table, expected in baseline.items():
        assert rows(run.target.read(table)) == rows(expected), table

    report = {name: counts for name, *counts in rows(roll_back(run))}
    assert (report["monthly_facts"], report["codes"]) == ([4, 2, 2], [3, 3, 0])
    for table, expected in baseline.items():
        retained_df = expected.filter("customer_key IN ('K', 'BYSTANDER')")
        assert rows(run.target.read(table)) == rows(retained_df), table
    assert set(
        collect_as_dict(roll_back(run), "table_name", "rows_removed").values()
    ) == {0}
    with pytest.raises(RuntimeError, match="rolled back"):
        run_module(run, "SPEC")


def test_history_is_compared_only_for_existing_customers(tables, tmp_path):
    run = Migration(tables, tmp_path, OPTIONS)
    run.apply(steps.match_customers)
    with mock.patch.object(history, "unseen", wraps=history.unseen) as unseen_spy:
        run.apply(steps.add_monthly_facts)
    assert rows(unseen_spy.call_args.args[1], "target_no") == [("T1",)] * 3
    assert (
        rows(run.target.published("monthly_facts"), "target_no")
        == [("S2",)] * 2 + [("T1",)] * 2
    )


def test_new_customer_history_from_later_wave_is_compared_and_rolled_back(
    tables, tmp_path
):
    run = Migration(tables, tmp_path / "the target", OPTIONS)
    run.apply(steps.match_customers)
    family = history.MONTHLY_FACTS
    inserts_df = history.build_rows_to_insert(
        family, *steps.prepare_history_inputs(run, family), run.key_map
    )
    with run.target.publish() as writer:
        writer.append(
            family.table, inserts_df.filter("yyyymm IS NOT NULL").distinct().coalesce(1)
        )
    run.apply(steps.add_monthly_facts)
    retained_rows = [("T1", None), ("T1", "202602")]
    columns = "target_no", "yyyymm"
    assert rows(run.target.published(family.table), *columns) == [
        ("S2", "202601"),
        *retained_rows,
    ]
    assert (
        collect_as_dict(roll_back(run), "table_name", "rows_removed")[family.table] == 1
    )
    assert rows(run.target.published(family.table), *columns) == retained_rows


def test_target_history_is_scanned_once_per_family(spark, tables, tmp_path):
    run = Migration(tables, tmp_path, OPTIONS)
    run.apply(steps.match_customers)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), folders_scanned(spark) as folders:
        run_module(run, "TRXN")
    # One scan to detect hot keys, plus one per bank and history family.
    assert sum(folder.endswith("txn_history.parquet") for folder in folders) <= 7


@pytest.mark.parametrize("join_once", [True, False])
def test_history_load_handles_nulls_and_duplicates_regardless_of_join_once(
    spark, make_tables, tmp_path, join_once
):
    new_key = spark.range(1).select(surrogate_key(lit("S2"), "wave-1")).first()[0]
    staged = [
        make_monthly_fact("SOURCE", key, month)
        for key in ("S", None)
        for month in ("01", "02", None)
    ]
    existing = [(new_key, "01"), (new_key, None), (None, "02"), ("BYSTANDER", "02")]
    source_tables = make_tables(
        customer_buffer=[{"source_key": "S", "customer_no": "S2"}] * 2,
        txn_history=[*staged, *(make_monthly_fact("TARGET", *row) for row in existing)]
        * 2,
    )
    run = Migration(
        source_tables, tmp_path, MigrationOptions("wave-1", join_once=join_once)
    )
    run.apply(steps.match_customers)
    run.apply(steps.add_monthly_facts, steps.add_transactions)
    assert (
        rows(run.target.published("monthly_facts"), "yyyymm")
        == [(None,)] * 2 + [("02",)] * 2
    )
    assert rows(run.target.published("transactions")) == []


def test_history_loads_into_empty_target(make_tables, tmp_path):
    source_tables = make_tables(
        customer_buffer=[{"source_key": "S", "customer_no": "S2"}],
        txn_history=[make_monthly_fact("SOURCE", "S", "202601")],
    )
    run = Migration(source_tables, tmp_path, OPTIONS)
    run.apply(steps.match_customers)
    run.apply(steps.add_monthly_facts)
    assert rows(run.target.read("monthly_facts"), "yyyymm") == [("202601",)]


def test_rollback_skips_join_for_fully_retained_or_fully_deleted_files(
    tables, tmp_path
):
    run = Migration(tables, tmp_path, OPTIONS)
    run.apply(steps.match_customers)
    run.apply(steps.create_customers, steps.add_profiles, steps.assess_risk)
    run.apply(steps.add_monthly_facts, steps.update_ratings)
    with mock.patch.object(
        rollback, "salted_lookup", wraps=rollback.salted_lookup
    ) as lookup_spy:
        removed = collect_as_dict(roll_back(run), "table_name", "rows_removed")
    assert (removed["customers"], removed["monthly_facts"], lookup_spy.call_count) == (
        1,
        2,
        0,
    )
    assert rows(run.target.published("monthly_facts"), "customer_key") == [("K",)] * 2
    assert rows(run.target.published("profiles")) == []


def test_rollback_counts_rows_without_extra_scans(spark, tables, migrated, tmp_path):
    run = Migration(
        tables, shutil.copytree(migrated.target.root, tmp_path / "target"), OPTIONS
    )
    with folders_scanned(spark) as folders:
        roll_back(run)
    scans = Counter(folder.rpartition("/")[2] for folder in folders)
    for table in ("extensions", "answers", "reviews", "parties", "party_subtypes"):
        assert scans[table] == 1, table
    assert max(scans[table] for table in CUSTOMER_TABLES) == 2


@pytest.mark.parametrize("files", [1, 3, 7])
def test_rollback_counts_duplicate_rows_and_keeps_null_keys(
    spark, tables, tmp_path, files
):
    run = Migration(tables, tmp_path, OPTIONS)
    run.apply(steps.match_customers)
    new_key = collect_as_dict(run.key_map, "source_key", "customer_key")["FRESH"]
    keys = array(*map(lit, [new_key, new_key, new_key, "K", "K", None, None]))
    keys_df = spark.range(7, numPartitions=files).select(
        keys[col("id")].alias("customer_key")
    )
    with run.target.publish() as writer:
        for table in ("products", "purposes", "transactions", "reviews", "profiles"):
            writer.append(table, keys_df)
        for table in ("accounts", "parties"):
            writer.append(table, keys_df.limit(0))
    removed = Counter(collect_as_dict(roll_back(run), "table_name", "rows_removed"))
    assert removed == Counter(codes=6, transactions=3, reviews=3)
    for table in ("products", "purposes", "transactions", "reviews", "profiles"):
        assert rows(run.target.published(table)) == [
            (None,),
            (None,),
            ("K",),
            ("K",),
        ], table


def test_staged_customers_are_joined_to_key_map_once(tables, tmp_path):
    run = Migration(tables, tmp_path, OPTIONS)
    run.apply(steps.match_customers)
    with mock.patch.object(
        customers, "sources", wraps=customers.sources
    ) as sources_spy:
        run.apply(steps.add_codes, steps.add_profiles, steps.add_party_subtypes)
    assert sources_spy.call_count == 1


def test_interrupted_rollback_leaves_target_unchanged(tables, migrated):
    with pytest.raises(SimulatedCrash), stop_after_writing("accounts"):
        roll_back(Migration(tables, migrated.target.root, OPTIONS))
    assert (
        Migration(tables, migrated.target.root).target.version
        == migrated.target.version
    )


def test_failed_module_calls_are_logged(spark, tables, tmp_path):
    run = Migration(tables, tmp_path / "target")
    assert not run_module(run, "OTHER")
    with pytest.raises(LookupError, match="decisions"):
        run_module(run, "ACCT")
    wrong_schema_paths = {
        name: tables.path("events") for name in MODULES["CIF"].sources
    }
    run = Migration(
        SourceTables(spark, "unused", wrong_schema_paths), tmp_path / "target"
    )
    with pytest.raises(SchemaMismatchError):
        run_module(run, "CIF")
    log_rows = rows(run.target.read(RUN_LOG_TABLE), "step", "module", "error_flag")
    assert log_rows == [(1, "OTHER", "Y"), (2, "ACCT", "Y"), (3, "CIF", "Y")]


def test_second_wave_matches_first_wave_customers_with_shared_numbers(tables, tmp_path):
    first_wave = Migration(
        tables, tmp_path, MigrationOptions("one", shared_numbers=True)
    )
    run_module(first_wave, "CIF")
    second_wave = Migration(
        tables, tmp_path, MigrationOptions("two", shared_numbers=True)
    )
    first_wave_keys = collect_as_dict(first_wave.key_map, "source_key", "customer_key")
    assert (
        collect_as_dict(second_wave.decide(), "source_key", "master_key")
        == first_wave_keys
    )
    assert second_wave.target.version == first_wave.target.version


def test_sample_audit_covers_every_stratum(spark, any_dir):
    candidates = to_row_multiset(run_sql(load_sql("audit_candidates"), any_dir))
    sampled = rows(
        queries.migration_sample_audit(spark, any_dir, seed=3, per_stratum=2)
    )
    assert len(set(sampled)) == len(sampled) and set(sampled) <= set(candidates)
    assert Counter(row[:3] for row in sampled) == {
        row[:3]: min(2, row[3]) for row in candidates
    }


def test_sample_audit_sorts_anomalies_first(spark, migrated):
    new_key = collect_as_dict(migrated.key_map, "source_key", "customer_key")["FRESH"]
    schema = "customer_key string, customer_type string, risk_level string"
    corrupted_df = create_literal_df(
        spark, [("K", "N", "M"), (new_key, "P", None)], schema
    )
    audit = audits.sample_audit(migrated.buffer, migrated.key_map, corrupted_df, seed=0)
    assert [row.verdict for row in audit.collect()] == [
        "MISMATCH",
        "MISSING",
        "OK_RAISED",
    ]


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (
            queries.migration_dry_run,
            {"customer_buffer": 2, "key_xref": 0, "customer_master": 1},
        ),
        (queries.combine_monthly_facts, {"txn_history": 1, "customer_buffer": 0}),
    ],
)
def test_queries_avoid_redundant_source_scans(spark, sample_dir, query, scans):
    plan = get_executed_plan(query(spark, sample_dir))
    assert {table: plan.count(f"/{table}.parquet") for table in scans} == scans


def test_hot_keys_are_detected_once_for_all_history_families(spark, make_tables):
    with mock.patch.object(history, "hot_keys", wraps=history.hot_keys) as hot_keys_spy:
        queries.history_load_controls(spark, make_tables().folder)
    assert hot_keys_spy.call_count == 1


def test_history_comparison_spreads_skewed_customer_month_across_partitions(spark):
    family = history.MONTHLY_FACTS
    constant_cols = ["'T' AS customer_key", "'WIRE' AS channel"]
    month_expr = "if(id % 10 = 0, '202601', '202602') AS yyyymm"
    staged_df = spark.range(40_000, numPartitions=32).selectExpr(
        *constant_cols, month_expr
    )
    existing_df = spark.range(2).selectExpr(*constant_cols, "'202601' AS yyyymm")
    key_map = create_literal_df(
        spark, [("S", "T"), ("A", "B")], "source_key string, customer_key string"
    )
    source_hot_keys = history.hot_keys(
        staged_df.selectExpr("'S' AS source_key"), "source_key"
    )
    hot_hashes = history.get_hot_customer_hashes(
        family, key_map, source_hot_keys["source_key"]
    )
    assert len(hot_hashes) == 1
    static_shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, static_shuffle_conf):
        new_df = history.unseen(family, staged_df, existing_df, hot_hashes)
        partition_sizes = dict(new_df.groupBy(spark_partition_id()).count().collect())
        status_counts = rows(
            history.with_load_status(family, staged_df, existing_df, hot_hashes)
            .groupBy("fate")
            .count()
        )
    assert status_counts == [("ALREADY_HELD", 4_000), ("LOADED", 36_000)]
    assert sum(partition_sizes.values()) == 36_000
    assert max(partition_sizes.values()) <= 36_000 / 4
