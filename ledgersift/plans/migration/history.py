"""Rekey staged transaction history to the target's customer keys and account numbers.

History is by far the largest table, and a suspense customer or account can skew it heavily. Each
record family is therefore read in a single pass across all its channels, and both lookup joins are
salted on precomputed hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)

from ledgersift.operators.joins import hot_keys, semi_join, salted_lookup
from ledgersift.operators.rows import union_all
from ledgersift.plans.migration.accounts import (
    with_final_account,
    with_padded_account_no,
)
from ledgersift.plans.migration.customers import get_target_customers
from ledgersift.runtime import create_scratch_dir
from ledgersift.sources.folders import StorageFormat

CHANNELS = "WIRE TTL CTS ACH MOI CHK ATM_CSH ATM_NCSH OTHER TRSF CCD DCD".split()

# Transaction types identified by a reference, and those identified only by their date.
REFERENCED_TYPES = ("WIRE", "CHK", "OTHER")
DATED_TYPES = ("CTS", "ACH", "CASHIERCHK", "TRSF", "CCARD", "DCARD")

# Monthly rows have a total, credit and debit column for each statistic.
_AGG_BY_STATISTIC = {"amt": "sum", "cnt": "sum", "min": "min", "max": "max"}
MEASURES = {
    f"{side}_{statistic}": agg_func
    for statistic, agg_func in _AGG_BY_STATISTIC.items()
    for side in ("total", "credit", "debit")
}


@dataclass(frozen=True)
class HistoryFamily:
    """A group of history rows whose ``record_type`` is one of ``kinds`` followed by ``suffix``.

    The rows are loaded into ``table`` with the given ``columns``. ``cleaned`` maps column names to
    SQL expressions that clean their values. ``occasion`` is the SQL expression that distinguishes
    rows of the same kind for a customer or account.
    """

    table: str
    suffix: str
    kinds: Sequence[str]
    kind_column: str
    columns: Sequence[str]
    occasion: str
    cleaned: Mapping[str, str] = field(default_factory=dict)

    @property
    def by_account(self) -> bool:
        return "account_no" in self.columns

    @property
    def identity(self) -> list[str]:
        """The natural key columns used to match a staged row to a target row."""
        account_columns = ["account_no"] if self.by_account else []
        return ["customer_key", *account_columns, self.kind_column, "occasion"]

    def rows(self, history: DataFrame) -> DataFrame:
        """Return this family's rows for both banks, with the kind extracted to ``kind_column``."""
        family_rows = history.filter(
            col("record_type").isin([kind + self.suffix for kind in self.kinds])
        )
        return family_rows.withColumn(
            self.kind_column, substring_index("record_type", " ", 1)
        )

    def of_bank(self, history: DataFrame, bank: str) -> DataFrame:
        """Return one bank's rows in the target table's schema."""
        rows = self.rows(history).filter(col("bank") == bank)
        return rows.select("customer_key", self.kind_column, *self.columns)

    def with_occasion(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("occasion", expr(self.occasion))


MONTHLY_FACTS = HistoryFamily(
    table="monthly_facts",
    suffix=" MTHLY FACT",
    kinds=CHANNELS,
    kind_column="channel",
    columns=["yyyymm", *MEASURES],
    occasion="yyyymm",
)
ACCOUNT_SUMMARIES = HistoryFamily(
    table="account_summaries",
    suffix=" MTHLY SMRY",
    kinds=CHANNELS,
    kind_column="channel",
    columns=["application", "account_no", "yyyymm", *MEASURES],
    occasion="yyyymm",
)
TRANSACTIONS = HistoryFamily(
    table="transactions",
    suffix=" FACT",
    kinds=REFERENCED_TYPES + DATED_TYPES,
    kind_column="txn_type",
    columns=["application", "account_no", "txn_date", "reference"],
    occasion=f"if(txn_type IN {REFERENCED_TYPES}, reference, string(txn_date))",
    cleaned={"reference": f"if(txn_type IN {REFERENCED_TYPES}, reference, NULL)"},
)
HISTORY_FAMILIES = [MONTHLY_FACTS, ACCOUNT_SUMMARIES, TRANSACTIONS]


def find_hot_history_keys(history: DataFrame) -> dict[str, list[int]]:
    """Return hashes of the hot ``source_key`` and ``padded`` account values in all staged history."""
    staged = history.filter("bank = 'SOURCE'").withColumnRenamed(
        "customer_key", "source_key"
    )
    return hot_keys(with_padded_account_no(staged), ["source_key", "padded"])


def rekey_history(
    family: HistoryFamily,
    history: DataFrame,
    key_map: DataFrame,
    account_mappings: DataFrame,
    prefix: str,
    hot: Mapping[str, Sequence[int]],
    keep_orphans: bool = False,
) -> DataFrame:
    """Rekey the family's staged rows to the target's customer keys and final account numbers.

    Rows whose customer is not in the key map are dropped, or kept with a null key if
    ``keep_orphans`` is set. Rows of customers created by this run are flagged ``is_created``. The
    key map is joined last to co-locate each customer's rows, so that their keys compress well.
    """
    staged = family.of_bank(history, "SOURCE")
    rows = staged.withColumnRenamed("customer_key", "source_key")
    if family.by_account:
        rows = with_final_account(
            with_padded_account_no(rows), account_mappings, prefix, hot["padded"]
        )
        rows = rows.withColumn("account_no", col("final_account"))
    customer_lookup = key_map.selectExpr(
        "source_key", "customer_key", "target_no", "action <> 'UPDATE' AS is_created"
    )
    how = "left" if keep_orphans else "inner"
    rows = salted_lookup(rows, customer_lookup, "source_key", hot["source_key"], how)
    cleaned_columns = {name: expr(sql) for name, sql in family.cleaned.items()}
    return rows.withColumns(cleaned_columns).select(
        "target_no", *staged.columns, "is_created"
    )


def get_hot_customer_hashes(
    family: HistoryFamily, key_map: DataFrame, hot_source_hashes: Sequence[int]
) -> list[int]:
    """Return hashes of the target keys that the hot source keys map to, at most one per source key.

    These are only needed for a family without accounts. There, a customer's rows share one natural
    key per channel and month, so the target side is small and cheap to replicate for every salt.
    """
    if family.by_account or not hot_source_hashes:
        return []
    hot_mappings = key_map.filter(
        expr(f"xxhash64(source_key) IN ({', '.join(map(str, hot_source_hashes))})")
    )
    return [row[0] for row in hot_mappings.select(xxhash64("customer_key")).collect()]


def select_comparable_history(
    held: Mapping[str, DataFrame], key_map: DataFrame
) -> DataFrame:
    """Persist and return the existing (``held``) rows that a staged row could match.

    Only migrated customers' rows are kept, without their measures and partitioned by ``table_name``.
    The rest of the target's history is therefore scanned only once.
    """
    history_keys = union_all(
        rows.drop("target_no", "application", *MEASURES).withColumn(
            "table_name", lit(table)
        )
        for table, rows in held.items()
    )
    migrated_keys = semi_join(history_keys, key_map, "customer_key")
    scratch_path = f"{create_scratch_dir(key_map.sparkSession, 'rows')}/data"
    return (
        StorageFormat(partition_by="table_name").write(migrated_keys, scratch_path).rows
    )


def has_created_customer_history(held: DataFrame, key_map: DataFrame) -> bool:
    """Return whether any existing (``held``) row belongs to a customer created by this run."""
    created_keys = key_map.filter("action = 'INSERT'").select("customer_key")
    return not semi_join(created_keys, held, "customer_key").isEmpty()


def build_rows_to_insert(
    family: HistoryFamily,
    staged: DataFrame,
    held: DataFrame,
    hot: Sequence[int],
    key_map: DataFrame,
    check_created_history: bool = True,
) -> DataFrame:
    """Return the :func:`unseen` rows in the target's schema, anti-joining only rows that may match.

    The target has no history for customers created by this run unless another wave loaded some
    first. If it has none, their rows skip the anti-join shuffle and are written to separate files.
    """
    if check_created_history and has_created_customer_history(held, key_map):
        return unseen(family, staged, held, hot).drop("is_created")
    existing_customer_inserts = unseen(
        family, staged.filter("NOT is_created"), held, hot
    )
    return existing_customer_inserts.unionByName(staged.filter("is_created")).drop(
        "is_created"
    )


def unseen(
    family: HistoryFamily, staged: DataFrame, held: DataFrame, hot: Sequence[int]
) -> DataFrame:
    """Return the :func:`rekey_history` rows with no match in ``held``, without deduplicating them."""
    return _join_existing_history(family, staged, held, hot, "left_anti").select(
        staged.columns
    )


def with_load_status(
    family: HistoryFamily, staged: DataFrame, held: DataFrame, hot: Sequence[int]
) -> DataFrame:
    """Add each :func:`rekey_history` row's status as ``fate``: LOADED, ALREADY_HELD or NO_CUSTOMER."""
    load_status = when(isnull("customer_key"), "NO_CUSTOMER").when(
        col("is_held"), "ALREADY_HELD"
    )
    joined = _join_existing_history(family, staged, held, hot, "left")
    return joined.select(*staged.columns, load_status.otherwise("LOADED").alias("fate"))


def _join_existing_history(
    family: HistoryFamily,
    staged: DataFrame,
    held: DataFrame,
    hot: Sequence[int],
    how: str,
) -> DataFrame:
    """Join staged rows to the target's natural keys, salted using :func:`get_hot_customer_hashes`.

    Staged rows with a null key column never match, so they are distributed by input partition ID to
    avoid null-key skew.
    """
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in family.identity))
    null_key_salt = when(has_null_key, spark_partition_id()).otherwise(-1)
    salted_staged = family.with_occasion(staged).withColumn("spread", null_key_salt)
    existing_keys = (
        family.with_occasion(held)
        .filter(~has_null_key)
        .select(family.identity)
        .distinct()
    )
    existing_lookup = existing_keys.withColumns(
        {"spread": null_key_salt, "is_held": lit(True)}
    )
    return salted_lookup(
        salted_staged, existing_lookup, [*family.identity, "spread"], hot, how
    )


def combined_monthly_facts(history: DataFrame, key_map: DataFrame) -> DataFrame:
    """Aggregate both banks' monthly facts per migrated customer.

    The load skips months present in both banks, whereas this returns the customer's full activity.
    Exact duplicate rows are treated as redeliveries and counted once.
    """
    facts = MONTHLY_FACTS.rows(history).filter(
        "yyyymm IS NOT NULL AND bank IN ('SOURCE', 'TARGET')"
    )
    facts = facts.withColumn("owner", concat("bank", "customer_key")).drop(
        "customer_key"
    )
    agg_exprs = [
        expr(f"{agg_func}({name}) AS {name}") for name, agg_func in MEASURES.items()
    ]
    # Pre-aggregate to one row per owner, channel and month so large owners do not skew the join.
    per_owner = (
        facts.distinct()
        .groupBy("owner", "bank", "channel", "yyyymm")
        .agg(*agg_exprs, count("*").alias("used"))
    )
    matched_customers = get_target_customers(key_map.filter("action = 'UPDATE'"))
    owners = key_map.selectExpr("'SOURCE' || source_key AS owner", "target_no").union(
        matched_customers.selectExpr("'TARGET' || customer_key", "target_no")
    )
    column_types = dict(per_owner.dtypes)
    return (
        per_owner.join(owners, "owner")
        .groupBy("target_no", "channel", "yyyymm")
        .agg(
            *(
                agg_expr.cast(column_types[name]).alias(name)
                for name, agg_expr in zip(MEASURES, agg_exprs)
            ),
            expr("sum(if(bank = 'SOURCE', used, 0)) AS source_rows"),
            expr("sum(if(bank = 'TARGET', used, 0)) AS target_rows"),
        )
    )
