"""Credit feeds: assessments, financial statements and collateral coverage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, inline, monotonically_increasing_id, when

from ledgersift.functions.dates import parse_date
from ledgersift.functions.lists import (
    greatest_item,
    size_or_zero,
    join_non_null,
    evaluate_once,
)
from ledgersift.functions.text import recode
from ledgersift.operators.graph import find_descendants
from ledgersift.operators.joins import lookup_join, hint_merge_join_if_large, tiled_join
from ledgersift.operators.rows import explode_children
from ledgersift.runtime import concurrently, materialize
from ledgersift.sources.codebook import CodeBook

# The probability of default of each rating grade, in percent.
DEFAULT_PROBABILITY_BY_GRADE = {
    "1": "0.0500",
    "2+": "0.0850",
    "2-": "0.0914",
    "3+": "0.0978",
    "3-": "0.1042",
    "4+": "0.1781",
    "4-": "0.2857",
    "5+": "0.4231",
    "5-": "0.7344",
    "6+": "0.9265",
    "6-": "1.2224",
    "7+": "2.7251",
    "7-": "3.5260",
    "8+": "4.1566",
    "8-": "6.6549",
    "9": "17.4410",
    "10": "34.4568",
    "D": "100.0000",
    "P1+": "0.4231",
    "P1": "0.7344",
    "P1-": "0.9265",
}

VALID_COLLATERAL = "05"


def assessment_feed(customers: DataFrame, codes: CodeBook) -> DataFrame:
    """Normalize the three versions of the assessment form to one layout.

    The old form stores the probability of default; for the newer ones it is derived from the grade.
    """
    forms = customers.select("customer_seq", inline("assessments"))
    stated_rate = when(col("form_version") == "OLD", col("default_rate").cast("string"))
    return (
        forms.filter("form_version IN ('OLD', 'A', 'B')")
        .join(codes.labels("TOOL", "tool", "tool_name"), "tool", "left")
        .select(
            "customer_seq",
            "form_no",
            "form_version",
            "grade",
            stated_rate.otherwise(
                recode("grade", DEFAULT_PROBABILITY_BY_GRADE, "")
            ).alias("default_percent"),
            "tool_name",
            parse_date("assessed", "/").alias("assessed"),
            join_non_null("reasons", ";").alias("reasons"),
        )
    )


def latest_statement_items(customers: DataFrame) -> DataFrame:
    """Return the line items of each company's latest annual statement, preferring IFRS to GAAP."""

    def with_gaap_fallback(ifrs: Column) -> Column:
        has_items = exists(
            ifrs, lambda statement: size_or_zero(statement["line_items"]) > 0
        )
        return when(has_items, ifrs).otherwise(_latest_statements("GAAP"))

    statements = evaluate_once(_latest_statements("IFRS"), with_gaap_fallback)
    statements_df = customers.select("customer_seq", inline(statements))
    return statements_df.select(
        "customer_seq",
        "basis",
        "variant_code",
        "statement_no",
        "currency",
        inline("line_items"),
    )


def _latest_statements(basis: str) -> Column:
    """Return the annual statements with the latest number of the highest (consolidated) variant."""
    annual = F.filter(
        "statements", lambda s: (s["basis"] == basis) & (s["period_months"] == 12)
    )
    latest_no = greatest_item(annual, lambda s: [s["variant_code"], s["statement_no"]])[
        "statement_no"
    ]
    return evaluate_once(
        latest_no,
        lambda number: F.filter(annual, lambda s: s["statement_no"] == number),
    )


def secured_lines(facilities: DataFrame, codes: CodeBook) -> DataFrame:
    """Return each active credit line with valid collateral (``root_id``) and its descendants."""
    roots = (
        _explode_collateral(
            facilities.filter("status = '1'"), codes, ["status"], keep=["node_id"]
        )
        .filter(col("status") == VALID_COLLATERAL)
        .select("node_id")
        .distinct()
    )
    return find_descendants(facilities, roots)


def facility_tree(facilities: DataFrame, codes: CodeBook) -> DataFrame:
    """Return the :func:`secured_lines` with each line's subject and approved amount."""
    lines = facilities.select("node_id", "subject", "currency", "approved")
    tree = secured_lines(facilities, codes).join(lines, "node_id")
    return tree.select("root_id", "node_id", "depth", "subject", "currency", "approved")


def loan_exposure(
    facilities: DataFrame, accounts: DataFrame, customers: DataFrame, codes: CodeBook
) -> DataFrame:
    """Return one row per collateral item and outstanding loan drawn on a line that it secures.

    A line may have many roots and many loans, and a root may have many pledges, so both
    many-to-many joins are tiled. Large tables are never broadcast; only the code lookups are.
    """
    parents = facilities.selectExpr(
        "node_id AS parent_id", "syndication AS parent_syndication"
    )
    syndicated = hint_merge_join_if_large(parents).filter(
        "parent_syndication IS NOT NULL"
    )
    enriched = facilities.join(syndicated, "parent_id", "left")
    lines = enriched.join(
        codes.labels("SUBJECT", "subject", "facility_name"), "subject"
    ).selectExpr(
        "node_id",
        "facility_id",
        "facility_name",
        "parent_syndication = 'GEN' AS line_syndicated",
    )
    outstanding = accounts.filter("kind = 'LOAN' AND balance > 0")
    loans = hint_merge_join_if_large(
        outstanding.select("node_id", "account_seq", "currency", "balance")
    )
    pledge_fields = ["collateral_no", "pledge_rate", "allocation_rate"]
    root_cols = ["node_id", "customer_seq", "parent_syndication"]
    pledges = (
        _explode_collateral(
            enriched.filter("status = '1'"), codes, pledge_fields, keep=root_cols
        )
        .withColumnRenamed("node_id", "root_id")
        .join(
            hint_merge_join_if_large(customers.select("customer_seq", "customer_id")),
            "customer_seq",
        )
    )
    tree, loans, pledges = concurrently(
        facilities.sparkSession,
        partial(secured_lines, facilities, codes),
        partial(materialize, lookup_join(loans, lines, "node_id", "inner")),
        partial(
            materialize, pledges.withColumn("pledge_id", monotonically_increasing_id())
        ),
    )
    tree = hint_merge_join_if_large(tree)
    pledges = hint_merge_join_if_large(pledges)
    secured_loans = tiled_join(tree, loans, "node_id", "root_id", "account_seq")
    return tiled_join(
        secured_loans, pledges, "root_id", "account_seq", "pledge_id"
    ).selectExpr(
        "root_id",
        "node_id",
        "facility_id",
        "facility_name",
        "customer_id",
        "collateral_no",
        "pledge_rate",
        "allocation_rate",
        "account_seq",
        "currency",
        "balance",
        "if(line_syndicated OR parent_syndication IN ('AP', 'AR'), 'Y', '') AS syndicated",
    )


def _explode_collateral(
    facilities: DataFrame, codes: CodeBook, fields: list[str], keep: list[str]
) -> DataFrame:
    """Explode the collateral items, keeping only those of a known type."""
    known_types = codes.codes("COLLATERAL_TYPE", "collateral_type")
    items = explode_children(
        facilities, "collateral", ["collateral_type", *fields], keep
    )
    return items.join(known_types, "collateral_type", "left_semi")
