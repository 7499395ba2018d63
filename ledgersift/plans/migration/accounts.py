"""Assign final numbers to staged accounts and load the accounts of newly created customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    min_by,
    when,
)

from ledgersift.functions.text import has_text, recode, zero_pad
from ledgersift.operators.joins import anti_join, lookup_join, salted_lookup
from ledgersift.operators.rows import explode_children
from ledgersift.plans.migration.customers import (
    explode_mapped_items,
    join_mapped_sources,
)

# Account numbers in the cross-reference are zero-padded to this width.
XREF_ACCOUNT_WIDTH = 25

ATTRIBUTE_COLUMNS = ["application", "branch", "status", "balance"]
EXPECTED_ACTIVITY_COLUMNS = ["expected_count", "expected_amount"]
CROSSWALK_CATEGORIES = {"INSERT": "SOURCE_ONLY", "UPDATE": "SHARED"}


def with_padded_account_no(df: DataFrame) -> DataFrame:
    """Add ``padded``: ``account_no`` zero-padded to match the cross-reference, or null if blank."""
    padded = when(has_text("account_no"), zero_pad("account_no", XREF_ACCOUNT_WIDTH))
    return df.withColumn("padded", padded)


def get_account_mappings(xref: DataFrame) -> DataFrame:
    """Return the ``mapped_account`` for each ``padded`` number from its first cross-reference row."""
    return (
        xref.filter("kind = 'ACCOUNT'")
        .groupBy(col("source_no").alias("padded"))
        .agg(min_by("target_no", "xref_id").alias("mapped_account"))
    )


def with_final_account(
    padded_accounts: DataFrame,
    mappings: DataFrame,
    prefix: str,
    hot_hashes: Sequence[int] = (),
) -> DataFrame:
    """Add ``final_account``: the mapped number, falling back to ``prefix`` plus the source number."""
    final_account = coalesce("mapped_account", concat(lit(prefix), "account_no"))
    return salted_lookup(padded_accounts, mappings, "padded", hot_hashes).withColumn(
        "final_account", final_account
    )


def build_account_keys(
    buffer: DataFrame, history: DataFrame, xref: DataFrame, prefix: str
) -> DataFrame:
    """Return the final number of every account referenced by staged customers or staged history."""
    history_numbers = history.filter("bank = 'SOURCE'").select("account_no")
    numbers = (
        _staged_account_numbers(buffer)
        .union(history_numbers)
        .filter(has_text("account_no"))
        .distinct()
    )
    return with_final_account(
        with_padded_account_no(numbers), get_account_mappings(xref), prefix
    ).selectExpr(
        "account_no AS source_account",
        "padded",
        "final_account",
        "mapped_account IS NOT NULL AS mapped",
    )


def build_new_accounts(
    buffer: DataFrame,
    key_map: DataFrame,
    xref: DataFrame,
    existing_accounts: DataFrame,
    prefix: str,
) -> DataFrame:
    """Return the accounts of newly created customers with their final numbers.

    An account is excluded if it is in ``existing_accounts`` for the same application, or if its
    final number collides with a staged account number.
    """
    fields = ["account_no", *ATTRIBUTE_COLUMNS, *EXPECTED_ACTIVITY_COLUMNS]
    accounts = explode_mapped_items(
        buffer, key_map.filter("action = 'INSERT'"), "accounts", *fields
    )
    padded_accounts = with_padded_account_no(accounts.filter(has_text("account_no")))
    renumbered = with_final_account(padded_accounts, get_account_mappings(xref), prefix)
    unambiguous = anti_join(
        renumbered,
        _staged_account_numbers(buffer).toDF("final_account"),
        "final_account",
    )
    existing_accounts = existing_accounts.withColumnRenamed(
        "account_no", "final_account"
    )
    return anti_join(
        unambiguous, existing_accounts, ["final_account", "application"]
    ).selectExpr(
        "customer_key",
        "target_no",
        "account_no AS source_account",
        "final_account",
        *ATTRIBUTE_COLUMNS,
        *EXPECTED_ACTIVITY_COLUMNS,
    )


def build_crosswalk(
    buffer: DataFrame, key_map: DataFrame, xref: DataFrame
) -> DataFrame:
    """Build a crosswalk of old to new customer and account numbers for staff handling enquiries."""
    crosswalk_keys = key_map.filter(col("action").isin(*CROSSWALK_CATEGORIES))
    account_numbers = array_distinct("accounts.account_no").alias("numbers")
    account_holders = join_mapped_sources(buffer, crosswalk_keys, account_numbers)
    accounts = account_holders.withColumn(
        "account_no", explode(F.filter("numbers", has_text))
    )
    return lookup_join(
        with_padded_account_no(accounts), get_account_mappings(xref), "padded"
    ).select(
        "source_key",
        col("account_no").alias("source_account"),
        "source_no",
        "target_no",
        recode("action", CROSSWALK_CATEGORIES).alias("category"),
        "mapped_account",
    )


def _staged_account_numbers(buffer: DataFrame) -> DataFrame:
    return explode_children(buffer, "accounts", ["account_no"])
