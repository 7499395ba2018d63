"""All customers, accounts and payments here are made up."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgersift.plans.feeds import credit, delivery, queries
from ledgersift.plans.feeds.layouts import Layout
from ledgersift.sources.schemas import SchemaMismatchError
from ledgersift.sources.tables import SourceTables
from tests.support import (
    SimulatedCrash,
    code,
    collect_as_dict,
    read_column_without_spark,
    get_executed_plan,
    plans_of_passes,
    rows,
    settings,
    stop_after_writing,
    stop_at_rename,
)

RUN_DATE = date(2026, 7, 1)
DAY_BEFORE = date(2026, 6, 30)


@pytest.fixture
def run(spark, make_tables):
    return lambda query, **tables: query(spark, make_tables(**tables).folder)


def core(seq, **more):
    return {
        "customer_seq": seq,
        "source_system": "CORE",
        "customer_id": f"C{seq}",
        **more,
    }


def currency(name, convention, *quotes):
    rates = [
        {"rate_type": "DBU", "updated": day, "rate": Decimal(rate)}
        for day, rate in quotes
    ]
    return code("CURRENCY", name, kind=convention, rates=rates)


def make_wire(txn_id, day="20260630", **more):
    kind = {"kind": "WIRE_IN", "record_type": "M", "status": "OK"}
    return kind | {"txn_id": txn_id, "txn_date": day, "amount": Decimal(10), **more}


def test_every_rule_of_the_classification(run):
    # Guarantor, institution, sector, products and opening day; then class, status and segment.
    rules = [
        ("N", "N", "00706", False, "20200101", "A1", "O", "ID"),
        ("N", None, "00706", True, "20200101", "A2", "O", "CB"),
        (None, "N", "1", False, "20260624", "B1_OPEN", "O", "CB"),
        ("N", "N", "1", False, "20260623", "B1_CLOSE", "C", "NCR"),
        ("N", "N", "1", False, "20260701", "B1_CLOSE", "C", "NCR"),
        ("N", "N", "00717", True, "20200101", "B2", "O", "CB"),
        ("N", "Y", "00706", False, "20200101", "C1", "O", "NCR"),
        ("Y", "N", "1", False, "20200101", "D1", "C", "NCR"),
        ("Y", "N", "00706", False, "20200101", "E1", "C", "NCR"),
        ("Y", "Y", "00717", False, "20200101", "F1", "O", "ID"),
        ("Y", "N", "1", True, "20200101", "ELSE", "O", "CB"),
        ("N", "N", None, False, "20200101", "ELSE", "O", "CB"),
    ]
    classified = run(
        queries.customer_classification,
        core_customer=[
            core(
                seq,
                status="1",
                guarantor=g,
                financial_institution=i,
                sector=s,
                opened=opened,
            )
            for seq, (g, i, s, _, opened, *_) in enumerate(rules)
        ],
        core_account=[
            {"customer_seq": seq, "kind": "CASH", "case_status": "01"}
            for seq, rule in enumerate(rules)
            if rule[3]
        ],
    )
    assert rows(classified) == [(seq, *rule[5:]) for seq, rule in enumerate(rules)]


def test_a_customer_without_products_is_open_for_thirty_days(run):
    customers = [
        core(1, opened="20260601"),
        core(2, opened="20260531"),
        core(3, opened="99999999"),
        core(4, opened="20260601", guarantor="Y", guarantor_status="001"),
    ]
    statuses = run(queries.customer_activity_status, core_customer=customers)
    assert collect_as_dict(statuses, "customer_seq", "record_status") == {
        1: "O",
        2: "C",
        3: "C",
        4: "C",
    }


def test_each_currency_has_its_own_latest_rate(run):
    rates = run(
        queries.latest_fx_rates,
        code_lookup=[
            currency(
                "EUR", "D/M", ("2", "1.1"), ("2", "1.2"), ("1", "1.3"), ("3", "0")
            ),
            currency("JPY", "M/D", ("1", "2048")),
            currency("XXX", None, ("1", "1")),
        ],
    )
    assert rows(rates) == [
        ("EUR", "2", Decimal("1.2")),
        ("JPY", "1", Decimal("0.0004882813")),
    ]


def test_a_repaid_amount_is_rounded_once(run):
    loan = {
        "kind": "LOAN",
        "ledger": "1301",
        "product": "LL",
        "loan": {"amount": Decimal("0.05"), "currency": "A"},
        "currency": "B",
        "balance": Decimal("0.01"),
    }
    rates = [currency("A", "D/M", ("1", "0.5")), currency("B", "D/M", ("1", "0.4"))]
    feed = run(queries.loan_feed, core_account=[loan], code_lookup=rates)
    assert rows(feed, "loan_amount", "repaid_amount") == [
        (Decimal("0.03"), Decimal("0.02"))
    ]


def test_a_wire_without_reference_does_not_empty_the_voucher_feed(run):
    voucher = {
        "kind": "VOUCHER",
        "function_code": "1",
        "ledger": "2317",
        "txn_date": "20260630",
    }
    transactions = [
        make_wire(1, reference=None),
        make_wire(2, reference="W2  "),
        voucher | {"txn_id": 3, "reference": "W2"},
        voucher | {"txn_id": 4, "reference": "L1", "principal": Decimal(-5)},
    ]
    loan = {"kind": "LOAN", "ledger": "13", "account_no": "L", "sub_no": "1 "}
    feed = run(
        queries.other_transaction_feed, core_txn=transactions, core_account=[loan]
    )
    found = rows(feed, "txn_id", "section", "amount_in", "amount_out")
    assert found == [(4, "LOAN", 5, 0), (4, "SPECIAL", 5, 0)]
    audit = run(queries.voucher_exclusion_audit, core_txn=transactions)
    assert rows(audit) == [("20260630", 2, 1, 1, 0)]


@pytest.mark.parametrize("size", [3, 600])
def test_a_joint_account_relates_all_its_members_once(run, size):
    held = [{"joint_id": "C0", "status": "1"}] * 2
    second = [{"joint_id": "other", "status": "1"}]
    members = [
        core(n, joint_accounts=held + second * (n < 3)) for n in range(1, size + 1)
    ]
    parties = run(queries.joint_account_parties, core_customer=[core(0), *members])
    expected = {"JOINT MEMBER": size * (size - 1), "JOINT ACCOUNT": size}
    for found in (parties, parties.distinct()):
        assert (
            collect_as_dict(found.groupBy("relation").count(), "relation", "count")
            == expected
        )


def test_only_live_memberships_link_a_network(run):
    def member(seq, **accounts):
        return core(
            seq,
            joint_accounts=[{"joint_id": a, "status": s} for a, s in accounts.items()],
        )

    chain = [member(5, A="1"), member(6, A="1", B="1"), member(7, B="1", C="0")]
    others = [member(8, C="1"), member(1, A="0")]
    networks = run(queries.joint_holder_networks, core_customer=chain + others)
    assert rows(networks) == [(5, 5, 3, 2), (6, 5, 3, 2), (7, 5, 3, 2), (8, 8, 1, 1)]


def test_the_wire_feed_scans_only_its_day_and_columns(spark, sample_dir):
    plan = get_executed_plan(
        queries.wire_feed(spark, sample_dir).select("txn_id", "amount_in")
    )
    assert "EqualTo(txn_date,20260630)" in plan
    assert "beneficiary" not in plan and "Exchange hashpartitioning" not in plan


@pytest.fixture(scope="module")
def two_days(make_tables):
    wires = [
        make_wire(1, "20260629", customer_id="A"),
        *[make_wire(2, customer_id="B")] * 2,
        make_wire(3),
    ]
    return make_tables(core_txn=wires)


def test_control_totals_describe_every_feed(two_days, tmp_path):
    totals = rows(delivery.deliver_feeds(two_days, tmp_path, RUN_DATE))
    assert Counter(row[1:] for row in totals) == {
        (DAY_BEFORE, 3, 1, 30, 0): 1,
        (DAY_BEFORE, 0, 0, 0, 0): 1,
        (DAY_BEFORE, 0, 0, None, None): 5,
    }


def test_a_rerun_replaces_its_own_date_whole_or_not_at_all(
    two_days, make_tables, tmp_path
):
    def delivered():
        return [
            read_column_without_spark(tmp_path / f"2026-06-{day}/wire_feed", "txn_id")
            for day in (29, 30)
        ]

    for run_date in (DAY_BEFORE, RUN_DATE):
        delivery.deliver_feeds(two_days, tmp_path, run_date, ["wire_feed"])
    corrected = make_tables(core_txn=[make_wire(9)])
    with pytest.raises(SimulatedCrash), stop_after_writing("wire_feed"):
        delivery.deliver_feeds(corrected, tmp_path, RUN_DATE, ["wire_feed"])
    assert delivered() == [[1], [2, 2, 3]]
    totals = tmp_path / "2026-06-30" / delivery.CONTROL_TOTALS_TABLE
    assert read_column_without_spark(totals, "row_count") == [3]
    with pytest.raises(SimulatedCrash), stop_at_rename(2):
        delivery.deliver_feeds(corrected, tmp_path, RUN_DATE, ["wire_feed"])
    assert not totals.exists()
    delivery.deliver_feeds(corrected, tmp_path, RUN_DATE, ["wire_feed"])
    assert (delivered(), read_column_without_spark(totals, "row_count")) == (
        [[1], [9]],
        [1],
    )


def test_redelivering_one_feed_keeps_the_totals_of_the_others(
    two_days, make_tables, tmp_path
):
    delivery.deliver_feeds(two_days, tmp_path, RUN_DATE, ["wire_feed", "loan_feed"])
    corrected = make_tables(core_txn=[make_wire(9)])
    again = delivery.deliver_feeds(corrected, tmp_path, RUN_DATE, ["wire_feed"])
    totals = collect_as_dict(again, "feed", "row_count")
    assert totals == {"wire_feed": 1, "loan_feed": 0}


def test_a_receiver_can_have_its_own_layout(two_days, tmp_path):
    layout = Layout(
        ["processing_date", "reserved", "txn_id", "system"], {"system": "CORE"}
    )
    delivery.deliver_feeds(
        two_days, tmp_path, DAY_BEFORE, ["wire_feed"], {"wire_feed": layout}
    )
    delivered = two_days.spark.read.parquet(f"{tmp_path}/2026-06-29/wire_feed")
    assert rows(delivered) == [("2026-06-29", "", 1, "CORE")]


def test_nothing_is_delivered_from_a_table_of_the_wrong_shape(
    spark, two_days, tmp_path
):
    tables = SourceTables(spark, two_days.folder, {"core_txn": two_days.path("events")})
    with pytest.raises(SchemaMismatchError, match="core_txn"):
        delivery.deliver_feeds(tables, tmp_path, RUN_DATE)
    assert not any(tmp_path.iterdir())


def test_gaap_stands_in_only_where_the_latest_ifrs_statement_is_empty(run):
    def statement(basis, variant, number, *items, months=12):
        identity = {"basis": basis, "variant_code": variant, "statement_no": number}
        return identity | {
            "period_months": months,
            "line_items": [{"item_code": i} for i in items],
        }

    gaap = statement("GAAP", "1", 9, "gaap")
    consolidated = [
        statement("IFRS", "2", 1, "group"),
        statement("IFRS", "1", 2, "newer solo"),
    ]
    emptied = [statement("IFRS", "2", 1, "older"), statement("IFRS", "2", 2)]
    half_year = [statement("IFRS", "2", 3, "interim", months=6)]
    customers = [
        core(seq, statements=[*ifrs, gaap])
        for seq, ifrs in enumerate([consolidated, emptied, half_year])
    ]
    items = run(queries.latest_financial_statements, core_customer=customers)
    assert collect_as_dict(items, "customer_seq", "item_code") == {
        0: "group",
        1: "gaap",
        2: "gaap",
    }


def test_collateral_secures_loans_on_any_line_beneath_it_even_in_a_cycle(run):
    def line(node_id, parent_id, **more):
        return {"node_id": node_id, "parent_id": parent_id, "subject": "S", **more}

    pledged = [
        {"collateral_no": "valid", "collateral_type": "T", "status": "05"},
        {"collateral_no": "lapsed", "collateral_type": "T", "status": "09"},
        {"collateral_no": "unknown type", "collateral_type": "?", "status": "05"},
    ]
    exposure = run(
        queries.collateral_loan_exposure,
        facility_node=[
            line(1, 3, status="1", customer_seq=7, collateral=pledged),
            line(2, 1, status="0", syndication="GEN"),
            line(3, 2),
        ],
        core_account=[
            {
                "account_seq": node_id,
                "kind": "LOAN",
                "node_id": node_id,
                "balance": Decimal(owed),
            }
            for node_id, owed in ((1, 5), (2, 0), (3, 5))
        ],
        core_customer=[core(7)],
        code_lookup=[code("COLLATERAL_TYPE", "T"), code("SUBJECT", "S")],
    )
    assert rows(exposure, "account_seq", "collateral_no", "syndicated") == [
        (1, "lapsed", ""),
        (1, "valid", ""),
        (3, "lapsed", "Y"),
        (3, "valid", "Y"),
    ]


def test_purposes_are_recoded_by_customer_type_in_the_numbered_feed(run):
    def customer(seq, customer_id, kind, purposes, **more):
        described = {
            "customer_type": kind,
            "id_type": "11",
            "kyc": {"purposes": purposes},
        }
        return core(seq, **described) | {"customer_id": customer_id, **more}

    feed = run(
        queries.customer_feed_multi_source,
        core_customer=[
            customer(1, "b", "01", "01;06"),
            customer(2, "B", "02", "04;05;06"),
            customer(3, "a", "P", "01~x", source_system="PRIVATE"),
            customer(4, "a", "01", "01", private_bank="Y"),
            customer(5, " ", "01", "01"),
        ],
    )
    assert rows(feed, "row_no", "customer_seq", "purposes") == [
        (1, 2, "A05~A09~06"),
        (2, 3, "01~x"),
        (3, 1, "A02~A09"),
    ]


def test_a_line_with_many_pledges_and_loans_is_spread_over_tasks(spark, run):
    pledge = {"collateral_no": "same", "collateral_type": "T", "status": "05"}
    line = {"node_id": 1, "subject": "S", "status": "1", "customer_seq": 7}
    loan = {"kind": "LOAN", "node_id": 1, "balance": Decimal(5)}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exposure = run(
            queries.collateral_loan_exposure,
            facility_node=[line | {"collateral": [pledge] * 2000}],
            core_account=[loan | {"account_seq": number} for number in range(2000)],
            core_customer=[core(7)],
            code_lookup=[code("COLLATERAL_TYPE", "T"), code("SUBJECT", "S")],
        )
        sizes = [
            size for _, size in rows(exposure.groupBy(spark_partition_id()).count())
        ]
    assert sum(sizes) == 4_000_000 and max(sizes) < 1_500_000


def test_exposure_among_many_lines_is_found_without_broadcasting_their_links(run):
    lines = [
        {"node_id": node, "parent_id": node - 1 if node % 4 else None, "subject": "S"}
        for node in range(140_000)
    ]
    pledge = {"collateral_no": "only", "collateral_type": "T", "status": "05"}
    lines[0] |= {"status": "1", "customer_seq": 7, "collateral": [pledge]}
    loan = {"kind": "LOAN", "balance": Decimal(5)}
    with plans_of_passes() as plans:
        exposure = run(
            queries.collateral_loan_exposure,
            facility_node=lines,
            core_account=[
                loan | {"account_seq": node, "node_id": node} for node in (3, 4)
            ],
            core_customer=[core(7)],
            code_lookup=[code("COLLATERAL_TYPE", "T"), code("SUBJECT", "S")],
        )
    assert rows(exposure, "root_id", "account_seq", "collateral_no") == [(0, 3, "only")]
    levels = [
        step for plan in plans for step in plan.splitlines() if "], [origin#" in step
    ]
    assert len(levels) == 4 and all("SortMergeJoin" in step for step in levels)


def test_exposure_on_large_tables_broadcasts_only_the_codes(run):
    many = range(101_000)
    plans = []
    store = credit.materialize
    pledge = {"collateral_no": "one", "collateral_type": "T", "status": "05"}
    line = {"status": "1", "subject": "S", "syndication": "GEN", "collateral": [pledge]}
    loan = {"kind": "LOAN", "balance": Decimal(5)}

    def recorded(frame):
        plans.append(get_executed_plan(frame))
        return store(frame)

    with mock.patch.object(credit, "materialize", recorded):
        exposure = run(
            queries.collateral_loan_exposure,
            facility_node=[line | {"node_id": n, "customer_seq": n} for n in many],
            core_account=[loan | {"account_seq": n, "node_id": n} for n in many],
            core_customer=[core(n) for n in many],
            code_lookup=[code("COLLATERAL_TYPE", "T"), code("SUBJECT", "S")],
        )
    assert [
        plan.count("BroadcastHashJoin")
        for plan in [*plans, get_executed_plan(exposure)]
    ] == [1, 1, 0]
    found = rows(exposure, "root_id", "account_seq", "customer_id")
    assert found == [(n, n, f"C{n}") for n in many]


def test_joint_parties_are_paired_without_going_back_to_the_customers(
    spark, sample_dir
):
    assert "core_customer" not in get_executed_plan(
        queries.joint_account_parties(spark, sample_dir)
    )
