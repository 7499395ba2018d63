"""Transaction feeds: wires and non-wire accounting vouchers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    ltrim,
    rtrim,
    substring,
    trim,
    when,
)

from ledgersift.functions.dates import compact_text
from ledgersift.functions.text import without_controls
from ledgersift.operators.joins import anti_join, flag_present
from ledgersift.plans.feeds.accounts import LOAN_LEDGER_PREFIX, filter_loan_accounts
from ledgersift.plans.feeds.rates import USD, with_rate
from ledgersift.sources.codebook import CodeBook
from ledgersift.stamp import processing_date

# Ledger prefixes.
SPECIAL_LEDGERS = ["2317", "2327", "2545"]
LOAN_INTEREST_LEDGERS = ["1151", "2252"]
DEPOSIT_INTEREST_LEDGERS = ["2151"]

# Function codes that are not customer activity, on all ledgers and on special ledgers respectively.
EXCLUDED_FUNCTION = "150000"
EXCLUDED_SPECIAL_FUNCTION = "029000"

BRANCH_TELLER, ONLINE_TELLER = "3", "4"

_IS_WIRE_SQL = (
    "kind IN ('WIRE_IN', 'WIRE_OUT') AND record_type = 'M' AND status <> 'AMENDMENT'"
)


def filter_wires(transactions: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return non-amendment wire master records for the day before ``run_date``, or all dates if None."""
    wires = transactions.filter(_IS_WIRE_SQL)
    if run_date is None:
        return wires
    return wires.filter(col("txn_date") == compact_text(processing_date(run_date)))


def parse_originator_line(line_col: str) -> Column:
    """Return a line of the originator field, or an empty string unless the field starts with ``/``.

    The field contains an account and a name only when it has that prefix.
    """
    return when(col("originator_1").startswith("/"), col(line_col)).otherwise("")


def beneficiary_name() -> Column:
    """Concatenate the two beneficiary lines. Inbound text comes from other banks, so it is sanitized."""
    lines = ltrim("beneficiary_1"), ltrim("beneficiary_2")
    inbound_name = without_controls(concat_ws("", *lines))
    return when(col("kind") == "WIRE_IN", inbound_name).otherwise(concat(*lines))


def wire_feed(
    transactions: DataFrame, rates: DataFrame, run_date: date | None
) -> DataFrame:
    """Build the inbound and outbound wire feed from :func:`filter_wires`, with USD amounts and bank countries."""
    is_inbound = col("kind") == "WIRE_IN"
    usd_amount = expr("amount * rate").cast(USD)
    return with_rate(
        filter_wires(transactions, run_date), rates, "currency", "rate"
    ).select(
        "txn_id",
        "reference",
        "customer_id",
        when(is_inbound, "I").otherwise("O").alias("direction"),
        "txn_date",
        when(is_inbound, usd_amount).otherwise(0).alias("amount_in"),
        when(is_inbound, 0).otherwise(usd_amount).alias("amount_out"),
        without_controls("bank_name").alias("bank_name"),
        _bic_country("ordering_bic").alias("originator_country"),
        _bic_country("intermediary_bic").alias("intermediary_country"),
        _bic_country("beneficiary_bic").alias("beneficiary_country"),
        parse_originator_line("originator_1").alias("originator_id"),
        parse_originator_line("originator_2").alias("originator_name"),
        beneficiary_name().alias("beneficiary_name"),
    )


def other_transaction_feed(
    transactions: DataFrame, accounts: DataFrame, codes: CodeBook, run_date: date
) -> DataFrame:
    """Build the feed of loan-account and special-ledger vouchers, excluding those in the day's wire feed.

    A voucher in both categories appears once per ``section``. Signed principal and interest are
    mapped to inflows or outflows, depending on the ledger.
    """
    function_code = col("function_code")
    vouchers = (
        transactions.filter("kind = 'VOUCHER' AND reference IS NOT NULL")
        .filter(function_code != EXCLUDED_FUNCTION)
        .withColumns({"wire_ref": rtrim("reference"), "loan_ref": trim("reference")})
    )
    wire_refs = filter_wires(transactions, run_date).selectExpr(
        "rtrim(reference) AS wire_ref"
    )
    loan_refs = filter_loan_accounts(accounts).selectExpr(
        "account_no || trim(sub_no) AS loan_ref"
    )
    is_special = _has_ledger_prefix(SPECIAL_LEDGERS) & (
        function_code != EXCLUDED_SPECIAL_FUNCTION
    )
    eligible_vouchers = flag_present(vouchers, loan_refs, "loan_ref", "on_loan").filter(
        col("on_loan") | is_special
    )
    sections = array(when(col("on_loan"), "LOAN"), when(is_special, "SPECIAL"))

    principal = col("principal")
    interest = col("interest")
    has_principal = _has_ledger_prefix([LOAN_LEDGER_PREFIX, *SPECIAL_LEDGERS])
    is_loan_interest = _has_ledger_prefix(LOAN_INTEREST_LEDGERS)
    is_deposit_interest = _has_ledger_prefix(DEPOSIT_INTEREST_LEDGERS)
    inflow = when(has_principal, -principal).when(is_loan_interest, -interest)
    outflow = when(has_principal, principal).when(is_deposit_interest, interest)
    is_lending = _has_ledger_prefix([LOAN_LEDGER_PREFIX, *LOAN_INTEREST_LEDGERS])
    teller_type = when(col("agent") == "ONLINE", ONLINE_TELLER).otherwise(BRANCH_TELLER)
    return (
        anti_join(eligible_vouchers, wire_refs, "wire_ref")
        .join(
            codes.labels("FUNCTION", "function_code", "function_name"),
            "function_code",
            "left",
        )
        .withColumn("section", explode(sections))
        .filter("section IS NOT NULL")
        .select(
            "txn_id",
            "section",
            "customer_id",
            "reference",
            "txn_date",
            when(is_lending, "LNA").otherwise("SAV").alias("application_code"),
            greatest(inflow, lit(0)).alias("amount_in"),
            greatest(outflow, lit(0)).alias("amount_out"),
            "function_code",
            "function_name",
            teller_type.alias("teller_type"),
        )
    )


def wire_exclusion_audit(transactions: DataFrame) -> DataFrame:
    """Count the vouchers remaining per day after excluding that day's wires.

    ``kept_tolerant`` follows anti-join semantics, as the feed does. ``kept_strict`` follows SQL
    ``NOT IN`` semantics, which keep no rows if any wire has a null reference. Both are computed with
    two aggregations, so the table is scanned once and no join is needed.
    """
    counts_by_reference = (
        transactions.filter(
            f"txn_date IS NOT NULL AND (kind = 'VOUCHER' OR {_IS_WIRE_SQL})"
        )
        .groupBy("txn_date", rtrim("reference").alias("reference"))
        .agg(
            expr("count_if(kind = 'VOUCHER') AS vouchers"),
            expr("count_if(kind <> 'VOUCHER') AS wires"),
        )
    )
    daily_counts = counts_by_reference.groupBy("txn_date").agg(
        F.sum("vouchers").alias("vouchers"),
        F.sum("wires").alias("wires"),
        expr("sum(if(reference IS NULL, wires, 0)) AS null_wires"),
        expr(
            "sum(if(reference IS NOT NULL AND wires = 0, vouchers, 0)) AS kept_tolerant"
        ),
    )
    strict_sql = "CASE WHEN wires = 0 THEN vouchers WHEN null_wires > 0 THEN 0 ELSE kept_tolerant END"
    return (
        daily_counts.filter("vouchers > 0")
        .withColumn("kept_strict", expr(strict_sql))
        .drop("wires")
    )


def find_wires_missing_rates(
    transactions: DataFrame, rates: DataFrame, base_currency: str = "USD"
) -> DataFrame:
    """Summarize wires with no exchange rate by day and currency.

    The feed converts them at a default rate of 1, so their USD amounts and any threshold alerts
    based on them are incorrect.
    """
    fx_wires = filter_wires(transactions).filter(
        ~col("currency").eqNullSafe(base_currency)
    )
    return (
        fx_wires.join(rates, "currency", "left_anti")
        .groupBy("txn_date", "currency")
        .agg(
            count("*").alias("wires"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
        )
    )


def _bic_country(bic_col: str) -> Column:
    return substring(bic_col, 5, 2)


def _has_ledger_prefix(prefixes: Sequence[str]) -> Column:
    return reduce(or_, (col("ledger").startswith(prefix) for prefix in prefixes))
