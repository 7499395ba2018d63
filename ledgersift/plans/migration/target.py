"""Initial state of the target bank's tables, before the first migration.

The tables are views over the source tables. A migration publishes its inserts and updates on top
of them and never copies unchanged data.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersift.functions.dates import parse_timestamp
from ledgersift.functions.text import number_key
from ledgersift.operators.rows import explode_children, add_missing_columns
from ledgersift.plans.migration import history, lists, parties
from ledgersift.plans.watchlist.directory import entry_kind, join_group_details
from ledgersift.sources.tables import SourceTables

# Customer master columns that are normalized into separate tables in the target.
_NESTED_COLUMNS = [
    "ext",
    "answer",
    "accounts",
    "parties",
    "reviews",
    "cases",
    "filings",
]


def get_initial_table_loaders(
    tables: SourceTables,
) -> dict[str, Callable[[], DataFrame]]:
    """Return lazy loaders by table name, so only the tables a step needs are planned and read."""
    loaders = {
        "customers": _load_customers,
        "profiles": _load_profiles,
        "customer_numbers": _load_customer_numbers,
        "extensions": _load_extensions,
        "answers": _load_answers,
        "accounts": _load_accounts,
        "reviews": _load_reviews,
        "cases": _load_cases,
        "parties": _load_parties,
        "party_subtypes": _load_party_subtypes,
        "list_groups": _load_list_groups,
        "list_entries": _load_list_entries,
        "live_settings": _load_live_settings,
        "wire_lists": _load_wire_lists,
        "wire_rules": _load_wire_rules,
        **{
            family.table: partial(_load_history, family)
            for family in history.HISTORY_FAMILIES
        },
    }
    return {name: partial(loader, tables) for name, loader in loaders.items()}


def _load_customers(tables: SourceTables) -> DataFrame:
    widened_score = col("risk_score").cast("decimal(20,2)")
    return (
        tables["customer_master"]
        .drop(*_NESTED_COLUMNS)
        .withColumn("risk_score", widened_score)
    )


def _load_profiles(tables: SourceTables) -> DataFrame:
    passthrough_cols = [
        "full_name",
        "native_name",
        "nationality",
        "record_status",
        "customer_type",
    ]
    return tables["customer_master"].selectExpr(
        "customer_key", *passthrough_cols, "date(opened) AS opened"
    )


def _load_customer_numbers(tables: SourceTables) -> DataFrame:
    normalized_number = number_key("customer_no").alias("customer_no")
    return tables["customer_master"].select(normalized_number, "customer_key")


def _load_extensions(tables: SourceTables) -> DataFrame:
    return (
        tables["customer_master"]
        .filter("ext IS NOT NULL")
        .select("customer_key", "ext.*")
    )


def _load_answers(tables: SourceTables) -> DataFrame:
    return (
        tables["customer_master"]
        .filter("answer IS NOT NULL")
        .select("customer_key", "answer")
    )


def _load_child_rows(tables: SourceTables, array_col: str, *fields: str) -> DataFrame:
    return explode_children(
        tables["customer_master"], array_col, fields, keep=["customer_key"]
    )


def _load_accounts(tables: SourceTables) -> DataFrame:
    return _load_child_rows(tables, "accounts", "account_no", "application")


def _load_reviews(tables: SourceTables) -> DataFrame:
    reviews_df = _load_child_rows(tables, "reviews", "review_date", "status")
    return add_missing_columns(
        reviews_df, {"changed_by": "string", "changed_at": "timestamp_ntz"}
    )


def _load_cases(tables: SourceTables) -> DataFrame:
    master_df = tables["customer_master"]
    exploded_df = master_df.selectExpr(
        "customer_key", "posexplode(cases) AS (pos, item)"
    )
    return exploded_df.selectExpr(
        "customer_key", "pos + 1 AS case_no", "item.*", "string(NULL) AS rescore"
    )


def _load_parties(tables: SourceTables) -> DataFrame:
    parties_df = _load_child_rows(tables, "parties", *parties.PARTY_FIELDS, "flag_mask")
    return add_missing_columns(
        parties_df, {"created_by": "string", "created_at": "timestamp_ntz"}
    )


def _load_party_subtypes(tables: SourceTables) -> DataFrame:
    parties_df = _load_child_rows(tables, "parties", *parties.PARTY_FIELDS, "subtypes")
    return parties.explode_subtypes(parties_df, "customer_key")


def _load_list_groups(tables: SourceTables) -> DataFrame:
    return lists.get_numbered_groups(tables.codes, "BRANCH")


def _load_list_entries(tables: SourceTables) -> DataFrame:
    entries_df = join_group_details(
        tables["list_entry"].filter("store = 'BRANCH'"), tables.codes, "left"
    )
    derived_cols = {
        "destination": entry_kind("list_type"),
        "created": parse_timestamp("created_text"),
    }
    return entries_df.withColumns(derived_cols).drop(
        "group_description", "list_type", "created_text"
    )


def _load_live_settings(tables: SourceTables) -> DataFrame:
    screening_points_df = lists.get_screening_points(tables.codes)
    return screening_points_df.selectExpr(
        "screen_point", "explode(group_nos) AS group_no", "module"
    )


def _load_wire_lists(tables: SourceTables) -> DataFrame:
    wire_lists_df = tables.codes.entries("WIRE_LIST")
    return wire_lists_df.selectExpr(
        "version_no", "code AS item", "kind <=> 'Y' AS enabled"
    )


def _load_wire_rules(tables: SourceTables) -> DataFrame:
    return tables.codes.entries("WIRE_RULE").selectExpr("version_no", "label AS item")


def _load_history(family: history.HistoryFamily, tables: SourceTables) -> DataFrame:
    return family.of_bank(tables["txn_history"], "TARGET")
