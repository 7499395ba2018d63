"""Aggregate wires into the monthly totals that monitoring uses as a customer's behavioural baseline."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    length,
    lit,
    substring,
    when,
)

from ledgersift.functions.dates import parse_date
from ledgersift.functions.text import has_text
from ledgersift.plans.feeds.rates import get_latest_rates
from ledgersift.plans.feeds.transactions import wire_feed
from ledgersift.runtime import materialize_with_metric
from ledgersift.sources.folders import StorageFormat
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MONTHLY_TOTALS_TABLE = "wire_monthly_totals"

_SUM_DECIMAL_TYPE = "decimal(38,2)"
# Maps the column prefix of each set of measures to the SQL predicate that selects its wires.
_SCOPE_FILTERS = {"": "true", "domestic_": "domestic", "foreign_": "NOT domestic"}
_DIRECTION_FILTERS = {
    "total": "true",
    "credit": "direction = 'I'",
    "debit": "direction = 'O'",
}
_MEASURES = {
    "amt": lambda condition: F.sum(
        coalesce(when(condition, col("amount")), lit(0)).cast(_SUM_DECIMAL_TYPE)
    ),
    "cnt": count_if,
    "min": lambda condition: F.min(when(condition, col("amount"))),
    "max": lambda condition: F.max(when(condition, col("amount"))),
}


def publish_monthly_totals(tables: SourceTables, warehouse: Warehouse) -> int:
    """Overwrite the monthly partitions covered by the transactions, leaving other months unchanged.

    The transactions must contain complete data for those months. Returns the number of wires skipped
    because of a missing customer or an invalid date, and records it as a step metric.
    """
    tables.check("core_txn", "code_lookup")
    wires = wire_feed(tables["core_txn"], get_latest_rates(tables.codes), run_date=None)
    has_keys = isnotnull("customer_id") & isnotnull("yyyymm")
    skipped_metric = coalesce(F.sum(when(~has_keys, col("total_cnt"))), lit(0))
    totals, skipped_count = materialize_with_metric(
        compute_monthly_totals(wires), skipped_metric
    )
    with warehouse.publish() as publication:
        storage_format = StorageFormat(partition_by="yyyymm")
        publication.replace_partitions(
            MONTHLY_TOTALS_TABLE, totals.filter(has_keys), storage_format
        )
        publication.finish(MONTHLY_TOTALS_TABLE, left_out=skipped_count)
    log.info("left out %d wires without a customer or a date", skipped_count)
    return skipped_count


def compute_monthly_totals(wires: DataFrame) -> DataFrame:
    """Compute the sum, count, min and max of wire feed rows per ``customer_id`` and ``yyyymm``.

    Each measure is computed for all, domestic (both banks in the same country) and foreign wires.
    Redelivered wires are deduplicated. A blank customer ID or an invalid date yields a null key.
    """
    origin = col("originator_country")
    destination = col("beneficiary_country")
    facts = wires.select(
        "txn_id",
        "direction",
        when(has_text("customer_id"), col("customer_id")).alias("customer_id"),
        when(isnotnull(parse_date("txn_date")), substring("txn_date", 1, 6)).alias(
            "yyyymm"
        ),
        expr("if(direction = 'I', amount_in, amount_out) AS amount"),
        ((origin == destination) & (length(origin) == 2))
        .eqNullSafe(True)
        .alias("domestic"),
    )
    return facts.distinct().groupBy("customer_id", "yyyymm").agg(*_build_aggregations())


def _build_aggregations() -> Iterator[Column]:
    for prefix, scope_sql in _SCOPE_FILTERS.items():
        for suffix, agg_func in _MEASURES.items():
            for direction, direction_sql in _DIRECTION_FILTERS.items():
                yield agg_func(expr(f"{scope_sql} AND {direction_sql}")).alias(
                    f"{prefix}{direction}_{suffix}"
                )
