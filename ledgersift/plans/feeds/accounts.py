"""Account feeds: current and savings accounts, time deposits and loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from ledgersift.functions.dates import compact_text
from ledgersift.functions.flags import null_to_zero
from ledgersift.functions.text import zero_pad_or_null, recode
from ledgersift.plans.feeds.rates import USD, with_rate
from ledgersift.stamp import processing_date

BRANCH_WIDTH = 4
LIVE, CLOSED = "0", "1"
PLACEHOLDER_DATE = "19000101"

INTERNAL_ACCOUNT_PREFIX = "74"
MAIN_ACCOUNT_SUFFIX = "000"
CERTIFICATE_LEDGERS = ["2327", "2545"]
CERTIFICATE_STATUSES = {"00": LIVE, "01": CLOSED}
LOAN_LEDGER_PREFIX = "13"


def cash_account_feed(accounts: DataFrame, run_date: date) -> DataFrame:
    """Build the feed of current and savings accounts, excluding the bank's internal accounts."""
    is_internal = col("account_no").startswith(INTERNAL_ACCOUNT_PREFIX)
    return _to_account_layout(
        accounts.filter("kind = 'CASH'").filter(~is_internal),
        run_date,
        application="SAV",
        number=concat("account_no", lit(MAIN_ACCOUNT_SUFFIX)),
        status=when(col("status") == "A", LIVE).otherwise(CLOSED),
        last_activity=col("maintained"),
    )


def time_deposit_feed(accounts: DataFrame, run_date: date) -> DataFrame:
    """Build the feed of time-deposit certificates."""
    return _to_account_layout(
        accounts.filter("kind = 'TIME'").filter(
            col("ledger").isin(CERTIFICATE_LEDGERS)
        ),
        run_date,
        application="COD",
        number=col("account_no"),
        status=recode("status", CERTIFICATE_STATUSES),
        last_activity=col("last_txn"),
    )


def filter_loan_accounts(accounts: DataFrame) -> DataFrame:
    """Return the loan accounts booked on a loan ledger."""
    return accounts.filter("kind = 'LOAN'").filter(
        col("ledger").startswith(LOAN_LEDGER_PREFIX)
    )


def loan_feed(accounts: DataFrame, rates: DataFrame, run_date: date) -> DataFrame:
    """Build the feed of loans and export bills, with principal and repaid amount in USD.

    Principal and balance may be in different currencies, so each is converted at its own rate.
    """
    terms = expr(
        "CASE WHEN product IN ('LL', 'LN') THEN loan WHEN product = 'NG' THEN bill END"
    )
    loans = filter_loan_accounts(accounts).withColumns(
        {"terms": terms, "terms_currency": terms.currency}
    )
    loans = with_rate(loans, rates, "terms_currency", "terms_rate")
    loans = with_rate(loans, rates, "currency", "balance_rate")
    principal = expr("terms.amount * terms_rate")
    repaid = principal - expr("balance * balance_rate")
    return _to_account_layout(
        loans,
        run_date,
        null_to_zero(principal.cast(USD)).alias("loan_amount"),
        null_to_zero(repaid.cast(USD)).alias("repaid_amount"),
        application="LNA",
        number=concat("account_no", "sub_no"),
        status=when(col("status") == "4", CLOSED).otherwise(LIVE),
        last_activity=coalesce("terms.dated", lit(PLACEHOLDER_DATE)),
    )


def _to_account_layout(
    accounts: DataFrame,
    run_date: date,
    *extra_cols: Column,
    application: str,
    number: Column,
    status: Column,
    last_activity: Column,
) -> DataFrame:
    return accounts.select(
        "account_seq",
        number.alias("account_nbr"),
        lit(application).alias("application_code"),
        "customer_id",
        zero_pad_or_null("branch", BRANCH_WIDTH).alias("branch_nbr"),
        col("opened").alias("opening_date"),
        status.alias("account_status"),
        last_activity.alias("last_activity"),
        lit(compact_text(processing_date(run_date))).alias("processing_date"),
        *extra_cols,
    )
