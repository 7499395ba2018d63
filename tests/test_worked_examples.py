"""Query tests on small synthetic inputs, with expected results hand-derived from business rules."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgersift.catalog import QUERIES
from tests.support import code, rows

NOT_DELETED = {"deleted": False}


def make_records(fields: str, *values: tuple, **common_fields) -> list[dict]:
    return [dict(zip(fields.split(), row)) | common_fields for row in values]


@pytest.fixture(scope="module")
def on(spark, make_tables):
    """Return a factory that creates input tables and returns a query runner for them.

    The runner takes a query name and optional space-separated columns, and returns the rows.
    """

    def make_query_runner(**tables):
        data_dir = make_tables(**tables).folder
        return lambda name, columns="": rows(
            QUERIES[name](spark, data_dir), *columns.split()
        )

    return make_query_runner


class TestWatchlists:
    @pytest.fixture(scope="class")
    @classmethod
    def query(cls, on):
        alias_fields = "alias_name updated property_bits strength_bits"
        active_entity = {
            "entity_id": 1,
            "status": "Active",
            "gender": "Female",
            "list_refs": ["The ISLAND TREASURY list", "Island Treasury 2"],
            "aliases": make_records(
                alias_fields,
                ("ann ", "20240101", 1, 4),
                ("Ann", "20250101", 3, 1),
                ("Annie", "20260101", 2, 4),
            ),
            "categories": [NOT_DELETED | {"level_2": "Sanctions Lists"}],
            "identifiers": make_records(
                "id_type id_number deleted",
                ("Passport", "p1", False),
                ("Passport", "P1 ", False),
                ("Passport", "P2", True),
                ("passport", "P3", False),
            ),
            "addresses": make_records(
                "seq city", (2, "Later"), (1, "Port"), **NOT_DELETED
            ),
        }
        deceased_entity = {
            "entity_id": 2,
            "status": "Active",
            "full_name": "Late Bob",
            "deceased": True,
            "updated_utc": datetime(2020, 2, 3, 23),
            "list_refs": ["island treasury"],
            "categories": active_entity["categories"],
            "identifiers": active_entity["identifiers"],
        }
        deleted_entity = {
            "entity_id": 3,
            "gender": "Male",
            "aliases": make_records(alias_fields, ("Cy", None, 1, 6)),
        }
        living_entity = deceased_entity | {"entity_id": 4, "deceased": False}
        return on(
            feed_entity=[
                active_entity | NOT_DELETED,
                deceased_entity,
                deleted_entity | {"deleted": True},
                living_entity,
            ],
            list_entry=make_records(
                "entry_id entity_id entry_name updated city",
                (1, 1, "ANN", "20250101", "Old Port"),
                (2, 9, "Dropped", "20250101", None),
                store="GLOBAL",
                group_no=1,
                deleted="N",
            ),
            code_lookup=[
                code("SETTING", "ALIAS_STRENGTH", "4"),
                code("SCREENED_ID_TYPE", "Passport"),
            ],
        )

    def test_name_and_version_come_from_strong_aliases_only(self, query):
        actual = query(
            "watchlist_strong_alias_list", "entity_id entry_name updated city gender"
        )
        assert actual == [
            (1, "ann ", "20240101", "Port", "F"),
            (3, "Cy", None, None, None),
        ]

    def test_identifiers_require_screened_type_and_entity_with_aliases(self, query):
        note = "Passport; see the provider for details"
        assert query("watchlist_identifier_list") == [
            (1, "Passport", "P1 ", "20260101", note)
        ]

    def test_deceased_entities_are_listed_by_full_name(self, query):
        assert query(
            "watchlist_jurisdiction_list", "entity_id entry_name updated origin"
        ) == [
            (1, "Ann", "20250101", "NAME"),
            (2, "Late Bob", "20200203", "DECEASED"),
        ]

    def test_detects_stale_details_when_version_is_unchanged(self, query):
        actual = query(
            "watchlist_stale_details", "entry_id detail stored_value feed_value"
        )
        assert actual == [(1, "city", "Old Port", "Port"), (1, "id_number", None, "p1")]

    def test_branch_profile_syncs_strong_aliases_and_branch_identifiers(self, query):
        assert query("watchlist_branch_sync_counts") == [
            ("BRANCH", 29, "INSERT", 1),
            ("GLOBAL", 1, "DELETE", 1),
            ("GLOBAL", 1, "INSERT", 1),
            ("GLOBAL", 1, "UPDATE", 1),
        ]


class TestMigration:
    """A merges into OLD, B is renumbered to NEW, C merges into NEW, and D's new number is taken."""

    @pytest.fixture(scope="class")
    @classmethod
    def query(cls, on):
        def make_staged_customer(
            customer_no: str, masks=(), account_nos=(), **risk_fields
        ) -> dict:
            accounts = make_records(
                "account_no", *zip(account_nos), application="SAV", expected_count=5
            )
            risks = make_records("flag_mask", *zip(masks), **risk_fields)
            return {
                "source_key": customer_no,
                "customer_no": customer_no,
                "risks": risks,
                "accounts": accounts,
            }

        monthly_fields = "bank customer_key yyyymm total_cnt total_min account_no"
        facts = make_records(
            monthly_fields,
            *[("SOURCE", "A", "202501", 2, Decimal(7))] * 2,
            ("TARGET", "k", "202501", 3, Decimal(4)),
            ("SOURCE", "B", "202501", None, None),
            ("SOURCE", "D", "202501", 9, None),
            record_type="WIRE MTHLY FACT",
        )
        counts_by_month = {
            "202412": 6,
            "202501": 7,
            "202502": 5,
            "202503": 8,
            "202513": 9,
        }
        summaries = make_records(
            monthly_fields,
            ("SOURCE", "A", "202501", 1, None, "1"),
            ("TARGET", "k", "202501", 1, None, "N1"),
            ("SOURCE", "A", None, 1, None, "1"),
            *(
                ("SOURCE", "B", month, count, None, "2")
                for month, count in counts_by_month.items()
            ),
            record_type="ACH MTHLY SMRY",
            application="SAV",
        )
        master_record = {"customer_key": "k", "customer_no": "old ", "restricted": "N"}
        return on(
            customer_buffer=[
                *[make_staged_customer("A", [1], ["1", "1", " "], restricted=True)] * 2,
                make_staged_customer("B", [2, 2], ["2"]),
                make_staged_customer("C", [10], ["3"]),
                make_staged_customer("D"),
            ],
            key_xref=make_records(
                "xref_id kind source_no target_no flag",
                (1, "CUSTOMER", "a", "OLD", "1"),
                (2, "CUSTOMER", "B", "NEW", "2"),
                (3, "CUSTOMER", "C", "new", "1"),
                (4, "CUSTOMER", "D", "OLD", "3"),
                (5, "CUSTOMER", "A ", "ELSE", "1"),
                (6, "CUSTOMER", "b", "new ", "2"),
                (7, "ACCOUNT", "1".zfill(25), "N1"),
                (8, "ACCOUNT", "2", "unpadded"),
            ),
            customer_master=[master_record | {"ext": {"flag_mask": 1}}],
            txn_history=facts + summaries,
        )

    def test_dry_run_counts_each_source_once(self, query):
        assert query("migration_dry_run") == [
            ("CLAIMED", 0, 0, 0),
            ("INSERT", 1, 1, 1),
            ("SKIPPED", 0, 0, 0),
            ("TAKEN", 1, 1, 0),
            ("UPDATE", 1, 1, 3),
            ("UPDATE2", 1, 1, 1),
        ]

    def test_accounts_are_mapped_by_padded_number_or_prefixed(self, query):
        actual = query("migrate_account_keys", "source_account final_account mapped")
        assert actual == [("1", "N1", True), ("2", "M2", False), ("3", "M3", False)]

    def test_crosswalk_excludes_merges_into_newly_inserted_customers(self, query):
        assert query("account_crosswalk") == [
            ("A", "1", "A", "OLD", "SHARED", "N1"),
            ("B", "2", "B", "NEW", "SOURCE_ONLY", None),
        ]

    def test_sums_source_and_target_totals_after_deduplication(self, query):
        columns = "target_no total_cnt total_min source_rows target_rows"
        expected = [("NEW", None, None, 1, 0), ("OLD", 5, 4, 1, 1)]
        assert query("combine_monthly_facts", columns) == expected

    def test_skips_summaries_already_in_target(self, query):
        months = ["202412", "202501", "202502", "202503", "202513"]
        expected = [*(("NEW", "M2", month) for month in months), ("OLD", "N1", None)]
        assert (
            query("migrate_account_summaries", "target_no final_account yyyymm")
            == expected
        )

    def test_breach_streak_spans_year_end_and_resets_when_count_equals_threshold(
        self, query
    ):
        assert query(
            "expected_activity_breaches", "yyyymm exceeded months_running"
        ) == [
            ("202412", "COUNT", 1),
            ("202501", "COUNT", 2),
            ("202503", "COUNT", 1),
        ]

    def test_controls_reconcile_staged_totals(self, query):
        actual = query("monthly_fact_controls", "fate row_count total_cnt")
        assert actual == [
            ("ALREADY_HELD", 2, 4),
            ("LOADED", 1, None),
            ("NO_CUSTOMER", 1, 9),
        ]

    def test_controls_reconcile_staged_row_counts(self, query):
        assert query("history_load_controls") == [
            ("account_summaries", "ACH", "ALREADY_HELD", 1),
            ("account_summaries", "ACH", "LOADED", 6),
            ("monthly_facts", "WIRE", "ALREADY_HELD", 2),
            ("monthly_facts", "WIRE", "LOADED", 1),
            ("monthly_facts", "WIRE", "NO_CUSTOMER", 1),
        ]

    def test_reports_only_changed_risk_attributes(self, query):
        expected = [
            ("NEW", "flag_mask", "0", "10"),
            ("OLD", "restricted", "false", "true"),
        ]
        assert query("risk_attribute_changes") == expected

    def test_renumbered_customer_includes_merged_flags(self, query):
        assert query("verify_flag_masks") == [("B", 2, "NEW", 10, True)]

    def test_mask_sum_audit_reports_lost_and_spurious_bits(self, query):
        assert query("flag_mask_sum_audit") == [("NEW", 12, 10, 2, 4)]

    def test_target_number_collision_is_renumbering_mismatch(self, query):
        assert query("verify_renumbering") == [
            ("B", "B", "NEW", "2", "INSERT", False, 2),
            ("D", "D", "OLD", "3", "TAKEN", True, 1),
        ]

    def test_mappings_differing_only_in_case_or_whitespace_do_not_conflict(self, query):
        columns = "xref_id source_no mapped_no applied_mapped_no"
        assert query("conflicting_mappings", columns) == [(5, "A", "ELSE", "OLD")]


class TestCustomerFeeds:
    @pytest.fixture(scope="class")
    @classmethod
    def query(cls, on):
        person = {
            "customer_seq": 1,
            "customer_id": "P",
            "customer_type": "01",
            "native_name": "王",
            "phone": "555",
            "established": "17521231",
            "sector": "00102",
            "kyc": {"status": "0", "occupation": "lapsed"},
            "joint_accounts": [{"joint_id": "N", "status": "1"}],
        }
        company = {
            "customer_seq": 2,
            "customer_id": "N",
            "customer_type": "04",
            "english_name": "",
            "established": "20000229",
            "industry": "7",
            "kyc": {"status": "1", "occupation": "trade"},
            "holders": make_records(
                "origin holder_no holder_id holder_type english_name established status",
                *[("CORE", 1, None, "00", None, "00000000", "1")] * 2,
                ("CORE", 2, "h2", "02", "Two", None, "9"),
                ("PORTAL", 3, "h3", "X", "Three", "19991231", "1"),
            ),
            "assessments": make_records(
                "form_no form_version grade default_rate tool assessed reasons",
                ("1", "OLD", "1", Decimal("1.5"), "T", "2024/02/29", ["a", None, "a"]),
                ("2", "B", "P1", Decimal("1.5"), "?", "2023/02/29", [None]),
                ("3", "A", "d"),
                ("4", "DRAFT", "1"),
            ),
        }
        monitored_parties = make_records(
            "party_role reference", ("OTH", "n_1 "), ("MS", "H2"), ("BOD", "h2")
        )
        return on(
            core_customer=[
                row | {"source_system": "CORE"} for row in (person, company)
            ],
            customer_master=[
                {"customer_key": "k", "customer_no": "n", "parties": monitored_parties}
            ],
            core_account=make_records(
                "account_seq kind account_no ledger branch status customer_id",
                (1, "CASH", "11", None, "7", "A", "P"),
                (2, "CASH", "741", None, "7", "A", "P"),
                (3, "CASH", "13", None, "12345", None, "p"),
                (4, "TIME", "14", "2545", "", "01", "p"),
                (5, "TIME", "15", "2327", None, "07", "p"),
                (6, "TIME", "16", "232701", "7", "00", "p"),
                maintained="20260101",
                last_txn="20260202",
            ),
            code_lookup=[code("TOOL", "T", "Tool")],
        )

    def test_customer_feed_keeps_only_valid_dates_and_active_occupations(self, query):
        columns = (
            "customer_type customer_name phone industry birth_date incorporation_date"
        )
        assert query(
            "customer_feed_classified", f"{columns} is_employee occupation"
        ) == [
            ("N", "", "", "7", "", "20000229", "N", "trade"),
            ("P", "王", "555", "999999", None, "", "Y", None),
        ]

    def test_cash_account_feed_excludes_internal_accounts(self, query):
        actual = query(
            "cash_account_feed", "account_nbr branch_nbr account_status last_activity"
        )
        assert actual == [
            ("11000", "0007", "0", "20260101"),
            ("13000", None, "1", "20260101"),
        ]

    def test_time_deposits_require_exact_ledger_match(self, query):
        actual = query(
            "time_deposit_feed", "account_nbr branch_nbr account_status last_activity"
        )
        assert actual == [
            ("14", "0000", "1", "20260202"),
            ("15", None, None, "20260202"),
        ]

    def test_interfaces_emit_one_row_per_account_with_constant_columns(self, query):
        columns = "account_nbr branch_nbr term_month loan_amount core_system"
        assert query("account_interface_delivery", columns) == [
            ("11000", "0007", None, None, ""),
            ("13000", "", None, None, ""),
            ("14", "0000", "", None, "CORE"),
            ("15", "", "", None, "CORE"),
        ]

    def test_customer_id_lookup_is_case_sensitive(self, query):
        expected = [("cash_account_feed", "p", 1), ("time_deposit_feed", "p", 2)]
        assert query("feed_unknown_customers") == expected

    def test_shareholder_feed_keeps_duplicates_and_generates_missing_ids(self, query):
        assert query(
            "shareholder_feed", "party_type party_id party_name birth_date status"
        ) == [
            ("MS", "h2", "Two", None, "C"),
            *[("OTH", "N_1", " ", "0000-00-00", "O")] * 2,
        ]

    def test_related_party_feed_unions_three_sources(self, query):
        assert query(
            "related_party_feed", "origin party_type party_id party_name birth_date"
        ) == [
            ("CORE", "BOD", "N_1", None, "0000-00-00"),
            ("CORE", "MS", "N_2", "Two", None),
            ("JOINT ACCOUNT", "OTH", "P_1", "王", "1752-12-31"),
            ("PORTAL", "X", "h3", "Three", "1999-12-31"),
        ]

    def test_parties_are_stale_when_closed_or_removed_from_role(self, query):
        actual = query("stale_related_parties", "party_role reference reason")
        assert actual == [("BOD", "H2", "REMOVED"), ("MS", "H2", "CLOSED")]

    def test_default_rates_depend_on_form_version(self, query):
        columns = "form_no default_percent tool_name assessed reasons"
        assert query("credit_assessment_feed", columns) == [
            ("1", "1.5000", "Tool", date(2024, 2, 29), "a;a"),
            ("2", "0.7344", None, None, None),
            ("3", "", None, None, None),
        ]


class TestWires:
    @pytest.fixture(scope="class")
    @classmethod
    def query(cls, on):
        wires = make_records(
            "txn_id kind currency originator_1 originator_2 beneficiary_1 beneficiary_2",
            *[(1, "WIRE_IN", "XXX", "/1", "ann  lee", " Bob\t", None)] * 2,
            (2, "WIRE_OUT", "USD", "2", "Ann Lee", " Bob", None),
            (3, "WIRE_OUT", "XXX", None, None, "Ann\n", " Lee"),
            record_type="M",
            status="OK",
            txn_date="20260630",
            amount=Decimal(5),
            ordering_bic="AAAAXY2X",
            intermediary_bic="BBBBZ",
        )
        watchlist_entries = make_records(
            "entry_id store entry_name deleted",
            (1, "GLOBAL", "Ann Lee ", "N"),
            (2, "INCOMING", "Bob", "N"),
            (3, "BRANCH", "Bób", "N"),
        )
        return on(core_txn=wires, list_entry=watchlist_entries)

    def test_parties_and_countries_depend_on_direction_and_prefix(self, query):
        country_columns = "originator_country intermediary_country beneficiary_country"
        party_columns = "originator_id originator_name beneficiary_name"
        assert query("wire_feed", f"txn_id {party_columns} {country_columns}") == [
            *[(1, "/1", "ann  lee", "Bob", "XY", "Z", None)] * 2,
            (2, "", "", None, "XY", "Z", None),
            (3, "", "", "Ann\nLee", "XY", "Z", None),
        ]

    def test_reports_missing_exchange_rates_for_foreign_currencies_only(self, query):
        assert query("unrated_wire_currencies") == [("20260630", "XXX", 3, 15, 5)]

    def test_parties_match_active_entries_ignoring_only_case_and_whitespace(
        self, query
    ):
        assert query(
            "wire_party_list_matches", "txn_id side entry_id matched_name"
        ) == [
            (1, "ORIGINATOR", 1, "ANN LEE"),
            (3, "BENEFICIARY", 1, "ANN LEE"),
        ]


def test_occupation_labels_handle_unknown_codes_differently_per_column(on):
    customers = make_records(
        "customer_key risk_score customer_no occupation job_title industry",
        ("a", Decimal(70), "1", "1", "1", "1"),
        ("b", Decimal(99), None, "?", "?", None),
        ("c", Decimal("99.01")),
        record_status="O",
        customer_type="P",
    )
    codes = [code("OCCUPATION", "1", "Pilot  "), code("JOB_TITLE", "1")]
    codes.append(code("INDUSTRY", "1", "Air"))
    assert on(customer_master=customers, code_lookup=codes)("high_risk_occupation") == [
        ("a", "_1", "1_Pilot", None, "1_Air", ""),
        ("b", None, None, "", None, ""),
    ]


def test_hotspots_count_blank_terms_in_field_total_only(on):
    def make_message(message_key: int, month: int, *term_verdicts: tuple) -> dict:
        hits = make_records("term verdict", *term_verdicts, field_path="59")
        return {
            "message_key": message_key,
            "created": datetime(2026, month, 1),
            "hits": hits,
        }

    messages = [
        make_message(
            1, 6, (" bank", "FALSE_HIT"), ("BANK", "TRUE_HIT"), ("b", None), (" ", None)
        ),
        make_message(2, 6, ("Bank", "FALSE_HIT"), ("a", None)),
        make_message(3, 7, ("b", None)),
    ]
    assert on(payment_message=messages)("alert_hotspots") == [
        ("59", 1, "BANK", 3, 2, 2, 6),
        ("59", 2, "A", 1, 1, 0, 6),
        ("59", 3, "B", 1, 1, 0, 6),
    ]


def test_replay_must_screen_each_live_message_exactly_once(on):
    live_ts = datetime(2026, 6, 5)
    first_replay_ts = datetime(2026, 7, 1)
    second_replay_ts = datetime(2026, 7, 2)
    messages = make_records(
        "created reference outcome",
        (live_ts, "p1", "SUCCESS"),
        (live_ts, "P2", "SUCCESS"),
        (first_replay_ts, "P1a", "SUCCESS"),
        (first_replay_ts, "P2a", "FAILED"),
        *[(second_replay_ts, "P1b", "SUCCESS")] * 2,
        (second_replay_ts, "P9b", "FAILED"),
    )
    assert on(payment_message=messages)("replay_coverage_gaps") == [
        ("A", "P2", 1, 0, "FAILED"),
        ("B", "P1", 2, 2, "REPEATED"),
        ("B", "P2", 0, 0, "NOT_SENT"),
    ]
