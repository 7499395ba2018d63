"""Streaming queries that process all available source data, with state in a scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.feeds.rates import get_latest_rates
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming import digests, errors, payments


def error_window_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each five-minute window of the event log as OK, WARNING or CRITICAL."""
    open_events = partial(SourceTables(spark, data_dir).stream, "events")
    return errors.compute_window_status(open_events, Warehouse.scratch(spark))


def error_window_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON digest for each five-minute and one-hour window that has errors."""
    events = SourceTables(spark, data_dir).stream("events")
    return digests.maintain_window_digests(events, Warehouse.scratch(spark))


def error_sliding_window(
    spark: SparkSession, data_dir: str, harmless_codes: Sequence[int] = (10, 16)
) -> DataFrame:
    """Count errors in six-minute windows sliding every five minutes, excluding harmless codes."""
    events = SourceTables(spark, data_dir).stream("events")
    return errors.sliding_status(events, Warehouse.scratch(spark), harmless_codes)


def wire_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wire feed for all dates, deduplicating redelivered wires."""
    tables = SourceTables(spark, data_dir)
    rates = get_latest_rates(tables.codes)
    return payments.maintain_wire_feed(
        tables.stream("core_txn"), rates, Warehouse.scratch(spark)
    )


def screening_volume_stream(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Singapore"
) -> DataFrame:
    """Count screened messages, alerts and timeouts per bank and local day."""
    messages = SourceTables(spark, data_dir).stream("payment_message")
    return payments.maintain_screening_volumes(messages, Warehouse.scratch(spark), zone)
