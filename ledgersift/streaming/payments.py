"""Incrementally update the wire feed and screening volumes from payment streams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from ledgersift.functions.dates import utc_to_local_time, parse_date
from ledgersift.functions.lists import size_or_zero
from ledgersift.operators.ranges import compute_covering_ranges, in_ranges
from ledgersift.operators.rows import create_literal_df
from ledgersift.plans.feeds.transactions import wire_feed
from ledgersift.sources.folders import StorageFormat
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming.sinks import for_each_batch, maintain_aggregate

WIRES, VOLUMES = "wire_feed", "screening_volumes"
TIMEOUT_MS = 60_000

PARQUET_PAGE_ROW_LIMIT = 2_000
_DAY_PARTITIONED_STORAGE = StorageFormat(
    partition_by="txn_day",
    options={"parquet.page.row.count.limit": str(PARQUET_PAGE_ROW_LIMIT)},
)


def maintain_wire_feed(
    transactions: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Append each wire to the feed table exactly once, even if it is late or redelivered.

    Streaming deduplication would need either a watermark, which drops late wires, or unbounded
    state. Instead, each batch is deduplicated against the table itself. The table is partitioned by
    day and sorted by id, so a batch only reads the ids that could match its own (see
    :func:`read_candidate_duplicate_ids`).
    """
    conformed_df = wire_feed(transactions, rates, run_date=None)

    def append_new_wires(batch_df: DataFrame, days: list[date | None], _: int) -> None:
        new_df = batch_df.distinct()
        if warehouse.has(WIRES):
            new_df = new_df.join(
                read_candidate_duplicate_ids(batch_df, days, warehouse),
                "txn_id",
                "left_anti",
            )
        sort_cols = "txn_day", "txn_id"
        sorted_df = new_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        with warehouse.publish() as publication:
            publication.append(WIRES, sorted_df, _DAY_PARTITIONED_STORAGE)

    dated_df = conformed_df.withColumn("txn_day", parse_date("txn_date"))
    for_each_batch(dated_df, "txn_day", append_new_wires, warehouse, WIRES, every)
    if not warehouse.has(WIRES):
        return create_literal_df(warehouse.spark, [], conformed_df.schema.toDDL())
    return warehouse.read(WIRES).select(conformed_df.columns)


def read_candidate_duplicate_ids(
    batch_df: DataFrame, days: list[date | None], warehouse: Warehouse
) -> DataFrame:
    """Return a superset of the stored ``txn_id`` values that also occur in the batch.

    A redelivered wire has the same date as the original, so other partitions are pruned without
    being listed. Within the remaining partitions, predicate pushdown skips every file, row group
    and page outside the batch's id ranges. With sequential ids, new ones need no data reads and
    each duplicate needs about one page.
    """
    id_filter = in_ranges("txn_id", compute_covering_ranges(batch_df, "txn_id"))
    return warehouse.read_days(WIRES, days).select("txn_id").filter(id_filter)


def maintain_screening_volumes(
    messages: DataFrame, warehouse: Warehouse, zone: str, every: str | None = None
) -> DataFrame:
    """Count messages, alerts and timeouts per bank and local day in the time zone ``zone``.

    State is one row per bank and day, so no watermark is needed and late messages always count.
    """
    alert_count = size_or_zero("hits.entity_no")
    timed_out = (col("outcome") == "FAILED") & (col("elapsed_ms") >= TIMEOUT_MS)
    agg_df = (
        messages.filter("created IS NOT NULL")
        .groupBy(to_date(utc_to_local_time("created", zone)).alias("local_day"), "bank")
        .agg(
            count("*").alias("messages"),
            count_if(alert_count > 0).alias("alerted_messages"),
            F.sum(alert_count).alias("alerts"),
            count_if(timed_out).alias("timeouts"),
        )
    )
    return maintain_aggregate(agg_df, warehouse, VOLUMES, ["local_day", "bank"], every)
