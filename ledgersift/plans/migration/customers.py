"""Resolve each staged customer to a target customer.

==========  =====================================================================================
Action      Meaning
==========  =====================================================================================
UPDATE      Merged into an existing target customer.
INSERT      Created under its mapped number, or its source number if unmapped.
UPDATE2     Merged into a customer created by the same run.
TAKEN       Quarantined: the number belongs to a different customer in the target.
CLAIMED     Quarantined: it has no mapping, and another staged customer is mapped onto its number.
SKIPPED     Excluded: it has no number, no merge target, or a conflicting unflagged mapping.
==========  =====================================================================================

Rows with the first three actions form the *key map*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from ledgersift.functions import ColumnLike
from ledgersift.functions.dates import parse_mixed_date
from ledgersift.functions.lists import size_or_zero, select_item_fields, tokens
from ledgersift.functions.text import number_key, recode, surrogate_key
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.rows import first_per_key, create_literal_df, union_all
from ledgersift.runtime import materialize

MAPPED_ACTIONS = ["UPDATE", "INSERT", "UPDATE2"]
QUARANTINE_REASONS = {
    "TAKEN": "The target already has a customer with this number",
    "CLAIMED": "Another staged customer is mapped onto this number",
}
ACTIONS = [*MAPPED_ACTIONS, *QUARANTINE_REASONS, "SKIPPED"]

# Cross-reference flags: merge into the target customer, or load under the target number.
MERGE_FLAG = "1"
RENUMBER_FLAGS = ["2", "3"]

PROFILE_COLUMNS = (
    "time_key full_name native_name country nationality record_status segment customer_type"
).split()

# The optional key map struct column that holds pre-joined staged customer data, and its fields.
_STAGED_COLUMN = "staged"
_LOADED_COLUMNS = [
    *PROFILE_COLUMNS,
    "open_date",
    "products",
    "purposes",
    "accounts",
    "risks",
    "parties",
]

_IS_MERGE_SQL = f"flag <=> '{MERGE_FLAG}'"

# Provisional action for a non-merge number, based only on the staged batch. ``contested`` is null if
# no other number is mapped onto it, and true if any such mapping is not a merge.
_BATCH_ACTION_SQL = """
    CASE WHEN mapped_no IS NULL AND contested IS NOT NULL THEN 'CLAIMED'
         WHEN flag IS NULL AND contested THEN 'SKIPPED'
         ELSE 'INSERT' END"""

# Final action, based on which customer owns the target number.
_ACTION_SQL = f"""
    CASE WHEN master_key IS NOT NULL THEN if({_IS_MERGE_SQL} AND mapped_no IS NOT NULL, 'UPDATE', 'TAKEN')
         WHEN {_IS_MERGE_SQL} THEN if(mapped_no IS NOT NULL AND is_created, 'UPDATE2', 'SKIPPED')
         ELSE within_batch END"""


def sources(buffer: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return the given columns of the staged customers, deduplicated by non-null ``source_key``."""
    keyed = buffer.filter("source_key IS NOT NULL").select("source_key", *columns)
    return keyed.dropDuplicates(["source_key"])


def join_mapped_sources(
    buffer: DataFrame, key_map: DataFrame, *columns: ColumnLike
) -> DataFrame:
    """Join each ``key_map`` row to the given columns of its staged customer."""
    if _STAGED_COLUMN in key_map.columns:
        key_map_columns = key_map.drop(_STAGED_COLUMN).columns
        return key_map.select(*key_map_columns, f"{_STAGED_COLUMN}.*").select(
            *key_map_columns, *columns
        )
    return sources(buffer, *columns).join(key_map, "source_key")


def with_staged(buffer: DataFrame, key_map: DataFrame) -> DataFrame:
    """Embed staged customer data in the key map so :func:`join_mapped_sources` can skip its join."""
    return join_mapped_sources(
        buffer, key_map, struct(*_LOADED_COLUMNS).alias(_STAGED_COLUMN)
    )


def explode_mapped_items(
    buffer: DataFrame, key_map: DataFrame, array_column: str, *fields: str
) -> DataFrame:
    """Explode the staged ``array_column`` of each ``key_map`` row, keeping the given ``fields``."""
    mapped_sources = join_mapped_sources(
        buffer, key_map, select_item_fields(array_column, fields)
    )
    return mapped_sources.select(
        *key_map.drop(_STAGED_COLUMN).columns, inline(array_column)
    )


def resolve_customers(
    buffer: DataFrame, xref: DataFrame, customers: DataFrame, key_namespace: str
) -> DataFrame:
    """Return each ``source_key`` with its ``action``, ``target_no`` and existing or new target key.

    A decision depends only on the customer number, so it is computed once per number and joined to
    the sources last. This keeps a placeholder number shared by millions of rows from skewing the
    resolution.
    """
    batch_decisions = _resolve_within_batch(materialize(_staged_numbers(buffer, xref)))
    by_number = lookup_join(
        batch_decisions, _find_number_owners(batch_decisions, customers), "target_no"
    ).selectExpr(
        "source_no", "target_no", "flag", "master_key", f"{_ACTION_SQL} AS action"
    )
    return _build_decisions(
        lookup_join(_source_numbers(buffer), by_number, "source_no"), key_namespace
    )


def resolve_by_shared_number(
    buffer: DataFrame, customers: DataFrame, key_namespace: str
) -> DataFrame:
    """Resolve customers when both banks share numbers: update existing numbers, insert new ones."""
    existing_numbers = (
        _target_numbers(customers)
        .groupBy("target_no")
        .agg(F.min("customer_key").alias("master_key"))
    )
    source_numbers = _source_numbers(buffer).selectExpr("*", "source_no AS target_no")
    resolved = lookup_join(source_numbers, existing_numbers, "target_no").selectExpr(
        "*",
        "string(NULL) AS flag",
        """CASE WHEN master_key IS NOT NULL THEN 'UPDATE'
                WHEN source_no IS NOT NULL THEN 'INSERT' END AS action""",
    )
    return _build_decisions(resolved, key_namespace)


def key_map(decisions: DataFrame) -> DataFrame:
    """Return the sources that are migrated, each with its target ``customer_key``."""
    mapped = decisions.filter(col("action").isin(MAPPED_ACTIONS))
    return mapped.withColumn("customer_key", coalesce("master_key", "new_key")).drop(
        "master_key", "new_key"
    )


def get_target_customers(key_map: DataFrame) -> DataFrame:
    """Return the ``customer_key`` and ``target_no`` of each customer affected by the migration."""
    return key_map.select("customer_key", "target_no").distinct()


def get_quarantined_customers(buffer: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the customers that need manual resolution, with the reason and their account count."""
    quarantined = decisions.filter(col("action").isin(*QUARANTINE_REASONS))
    account_count = size_or_zero("accounts.account_no").alias("accounts")
    return join_mapped_sources(buffer, quarantined, "full_name", account_count).select(
        "source_key",
        "source_no",
        "target_no",
        "action",
        recode("action", QUARANTINE_REASONS).alias("reason"),
        "full_name",
        "accounts",
    )


def new_profiles(buffer: DataFrame, key_map: DataFrame) -> DataFrame:
    """Return each new customer's typed profile, from the INSERT source with the lowest key."""
    open_date = parse_mixed_date("open_date").alias("opened")
    inserts = join_mapped_sources(
        buffer, key_map.filter("action = 'INSERT'"), *PROFILE_COLUMNS, open_date
    )
    candidates = inserts.select(
        "source_key", "customer_key", "target_no", *PROFILE_COLUMNS, "opened"
    )
    return first_per_key(candidates, ["customer_key", "target_no"], "source_key")


def build_new_codes(buffer: DataFrame, key_map: DataFrame) -> DataFrame:
    """Return one row per product or purpose code of each INSERT source."""
    inserts = join_mapped_sources(
        buffer, key_map.filter("action = 'INSERT'"), "products", "purposes"
    )
    unpivoted = inserts.selectExpr(
        "customer_key",
        "target_no",
        "stack(2, 'PRODUCT', products, 'PURPOSE', purposes) AS (code_kind, code)",
    )
    return unpivoted.withColumn("code", explode(tokens("code")))


def summarize_decisions(buffer: DataFrame, decisions: DataFrame) -> DataFrame:
    """Count sources, target numbers and accounts per action, including actions with no rows."""
    account_counts = join_mapped_sources(
        buffer, decisions, size_or_zero("accounts.account_no").alias("accounts")
    )
    zero_counts = create_literal_df(
        buffer.sparkSession,
        [(action, 0) for action in ACTIONS],
        "action string, accounts int",
    )
    return (
        union_all([account_counts, zero_counts])
        .groupBy("action")
        .agg(
            count("source_key").alias("sources"),
            count_distinct("target_no").alias("targets"),
            F.sum("accounts").alias("accounts"),
        )
    )


def get_customer_mappings(xref: DataFrame) -> DataFrame:
    """Return all customer rows of the cross-reference, with numbers normalized to join keys."""
    return xref.filter("kind = 'CUSTOMER'").select(
        "xref_id",
        number_key("source_no").alias("source_no"),
        number_key("target_no").alias("mapped_no"),
        "flag",
    )


def _source_numbers(buffer: DataFrame) -> DataFrame:
    keyed = buffer.filter("source_key IS NOT NULL")
    return keyed.select(
        "source_key", number_key("customer_no").alias("source_no")
    ).distinct()


def _staged_numbers(buffer: DataFrame, xref: DataFrame) -> DataFrame:
    """Return each distinct staged number with the ``mapped_no`` and ``flag`` of its first mapping."""
    staged = buffer.filter("source_key IS NOT NULL").select(
        number_key("customer_no").alias("source_no"), lit(True).alias("is_staged")
    )
    return (
        union_all([staged, get_customer_mappings(xref)])
        .filter("source_no IS NOT NULL")
        .groupBy("source_no")
        .agg(
            bool_or("is_staged").alias("is_staged"),
            min_by(struct("mapped_no", "flag"), "xref_id").alias("mapping"),
        )
        .filter("is_staged")
        .select("source_no", "mapping.*")
    )


def _resolve_within_batch(numbers: DataFrame) -> DataFrame:
    """Add each staged number's ``target_no`` and a provisional action based only on the batch."""
    inbound_mappings = (
        numbers.filter("mapped_no <> source_no")
        .groupBy(col("mapped_no").alias("source_no"))
        .agg(expr(f"bool_or(NOT {_IS_MERGE_SQL}) AS contested"))
    )
    return numbers.join(inbound_mappings, "source_no", "left").selectExpr(
        "*",
        "coalesce(mapped_no, source_no) AS target_no",
        f"{_BATCH_ACTION_SQL} AS within_batch",
    )


def _find_number_owners(batch_decisions: DataFrame, customers: DataFrame) -> DataFrame:
    """Find each ``target_no``'s owner: an existing (``master_key``) or new (``is_created``) customer.

    Only numbers that a staged customer merges into or collides with are returned.
    """
    incoming_numbers = batch_decisions.selectExpr(
        "target_no",
        f"{_IS_MERGE_SQL} AS folds",
        "within_batch = 'INSERT' AND NOT folds AS creates",
    )
    return (
        union_all([_target_numbers(customers), incoming_numbers])
        .groupBy("target_no")
        .agg(
            F.min("customer_key").alias("master_key"),
            bool_or("creates").alias("is_created"),
            bool_or("folds").alias("is_folded_into"),
            count("folds").alias("arrivals"),
        )
        .filter("is_folded_into OR (arrivals > 0 AND master_key IS NOT NULL)")
        .select("target_no", "master_key", "is_created")
    )


def _target_numbers(customers: DataFrame) -> DataFrame:
    return customers.select(
        number_key("customer_no").alias("target_no"), "customer_key"
    )


def _build_decisions(resolved: DataFrame, key_namespace: str) -> DataFrame:
    action = col("action")
    new_key = surrogate_key("target_no", key_namespace)
    return resolved.select(
        "source_key",
        "source_no",
        "target_no",
        coalesce(action, lit("SKIPPED")).alias("action"),
        when(action == "UPDATE", col("master_key")).alias("master_key"),
        when(action.isin("INSERT", "UPDATE2"), new_key).alias("new_key"),
        "flag",
    )
