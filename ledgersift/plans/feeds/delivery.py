"""Deliver a day's feeds to the monitoring system as one batch with control totals."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from ledgersift.filesystem import StoragePath
from ledgersift.functions.dates import compact_text
from ledgersift.operators.joins import anti_join
from ledgersift.operators.rows import (
    conform_to_layout,
    create_literal_df,
    union_all,
    add_missing_columns,
)
from ledgersift.plans.feeds import accounts, customers, layouts, parties, transactions
from ledgersift.plans.feeds.layouts import Layout
from ledgersift.plans.feeds.rates import get_latest_rates
from ledgersift.runtime import concurrently
from ledgersift.sources.codebook import CodeBook
from ledgersift.sources.csv_files import export_csv
from ledgersift.sources.folders import WriteResult, StagedOverwrite
from ledgersift.sources.tables import SourceTables
from ledgersift.stamp import processing_date

log = logging.getLogger(__name__)

CONTROL_TOTALS_TABLE = "control_totals"
_AMOUNT_COLUMNS = ["amount_in", "amount_out"]


@dataclass(frozen=True)
class Feed:
    """A feed definition: its build function, inputs and output layout.

    ``build`` is called with the named ``inputs`` in order, followed by the run date. Each input is
    a source table, ``codes`` or ``rates``. ``date_text`` formats the feed's processing date.
    """

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    layout: Sequence[str]
    date_text: Callable[[date], str] = compact_text

    @property
    def sources(self) -> set[str]:
        """The names of the source tables that the inputs depend on."""
        return {
            "code_lookup" if name in ("codes", "rates") else name
            for name in self.inputs
        }

    def rows(self, tables: SourceTables, run_date: date) -> DataFrame:
        """Build the feed's DataFrame for a run date without writing it."""

        def resolve_input(name: str) -> DataFrame | CodeBook:
            if name == "rates":
                return get_latest_rates(tables.codes)
            return tables.codes if name == "codes" else tables[name]

        return self.build(*map(resolve_input, self.inputs), run_date)

    def in_layout(
        self, tables: SourceTables, run_date: date, custom_layout: Layout | None
    ) -> DataFrame:
        """Build the feed with its processing date, in the standard layout or ``custom_layout``."""
        date_col = lit(self.date_text(processing_date(run_date)))
        df = (
            self.rows(tables, run_date)
            .withColumn("processing_date", date_col)
            .select(*self.layout)
        )
        return (
            conform_to_layout(df, custom_layout.fields, custom_layout.constants)
            if custom_layout
            else df
        )


_CUSTOMER_INPUTS = ["core_customer", "core_account", "facility_node"]

DAILY_FEEDS = {
    "customer_feed_classified": Feed(
        customers.classified_feed, _CUSTOMER_INPUTS, layouts.CUSTOMER
    ),
    "shareholder_feed": Feed(
        parties.shareholder_feed, ["core_customer"], layouts.SHAREHOLDER, date.isoformat
    ),
    "cash_account_feed": Feed(
        accounts.cash_account_feed, ["core_account"], layouts.ACCOUNT
    ),
    "time_deposit_feed": Feed(
        accounts.time_deposit_feed, ["core_account"], layouts.ACCOUNT
    ),
    "loan_feed": Feed(accounts.loan_feed, ["core_account", "rates"], layouts.LOAN),
    "wire_feed": Feed(
        transactions.wire_feed, ["core_txn", "rates"], layouts.WIRE, date.isoformat
    ),
    "other_transaction_feed": Feed(
        transactions.other_transaction_feed,
        ["core_txn", "core_account", "codes"],
        layouts.OTHER_TRANSACTION,
        date.isoformat,
    ),
}

# A branch with a private bank delivers these instead of the customer and shareholder feeds.
MULTI_SOURCE_FEEDS = {
    "customer_feed_multi_source": Feed(
        customers.multi_source_feed, _CUSTOMER_INPUTS, layouts.MULTI_SOURCE_CUSTOMER
    ),
    "related_party_feed": Feed(
        lambda df, _: parties.related_party_feed(df),
        ["core_customer"],
        layouts.RELATED_PARTY,
        date.isoformat,
    ),
}
FEEDS = DAILY_FEEDS | MULTI_SOURCE_FEEDS


def delivery_folder(root: str, run_date: date, name: str) -> str:
    """Return a feed's output path. It is per processing date, so a rerun affects no other date."""
    return f"{root}/{processing_date(run_date).isoformat()}/{name}"


def deliver_feeds(
    tables: SourceTables,
    root: str,
    run_date: date,
    feed_names: Sequence[str] = tuple(DAILY_FEEDS),
    custom_layouts: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Write the named feeds as Parquet, overwriting that date's output, and return control totals.

    All feeds are staged first. The old control totals are then unpublished, the feeds swapped in
    and the new totals published last, so any date that has totals is complete and matches them.

    Feeds use their standard layout by default. Pass ``custom_layouts`` for consumers that need a
    different column order, constants or reserved blank fields.
    """
    spark = tables.spark
    processing_day = processing_date(run_date)
    tables.check(*{source for name in feed_names for source in FEEDS[name].sources})
    path_for = partial(delivery_folder, root, run_date)

    def stage_feed(name: str) -> StagedOverwrite:
        df = FEEDS[name].in_layout(tables, run_date, (custom_layouts or {}).get(name))
        return StagedOverwrite(path_for(name), df)

    staged = dict(
        zip(
            feed_names,
            concurrently(spark, *(partial(stage_feed, name) for name in feed_names)),
        )
    )
    retained = (
        name
        for name in FEEDS.keys() - feed_names
        if StoragePath(spark, path_for(name)).exists()
    )
    feeds = {name: spark.read.parquet(path_for(name)) for name in retained}
    feeds |= {name: feed.load.rows for name, feed in staged.items()}
    totals = StagedOverwrite(
        path_for(CONTROL_TOTALS_TABLE), compute_control_totals(feeds, processing_day)
    )

    totals.withdraw()
    for name, feed in staged.items():
        log.info("%s for %s: %d rows", name, processing_day, feed.show().count)
    return totals.show().rows


def deliver_csv(
    tables: SourceTables, run_date: date, targets: Mapping[str, tuple[Layout, str]]
) -> dict[str, WriteResult]:
    """Write each named feed as quoted CSV in its consumer's layout, overwriting existing files."""
    tables.check(*{source for name in targets for source in FEEDS[name].sources})
    exports = (
        partial(export_csv, FEEDS[name].in_layout(tables, run_date, layout), path)
        for name, (layout, path) in targets.items()
    )
    return dict(zip(targets, concurrently(tables.spark, *exports)))


def compute_control_totals(
    feeds: Mapping[str, DataFrame], processing_day: date
) -> DataFrame:
    """Compute each feed's row count, distinct customer count and, for transactions, total amounts.

    Empty feeds are included in the result.
    """
    feed_dfs, placeholders = [], []
    for name, df in feeds.items():
        amount_cols = [column for column in _AMOUNT_COLUMNS if column in df.columns]
        marker_cols = lit(name).alias("feed"), lit(1).alias("one")
        with_customer_id = add_missing_columns(df, {"customer_id": "string"})
        feed_dfs.append(
            with_customer_id.select(*marker_cols, "customer_id", *amount_cols)
        )
        placeholders.append(
            (
                name,
                *(0 if column in amount_cols else None for column in _AMOUNT_COLUMNS),
            )
        )
    placeholder_schema = "feed string, amount_in int, amount_out int"
    placeholder_df = create_literal_df(
        feed_dfs[0].sparkSession, placeholders, placeholder_schema
    )
    return (
        union_all([*feed_dfs, placeholder_df])
        .groupBy("feed")
        .agg(
            lit(processing_day).alias("processing_date"),
            count("one").alias("row_count"),
            count_distinct("customer_id").alias("customer_count"),
            *(
                F.sum(col(column).cast("decimal(38,2)")).alias(column)
                for column in _AMOUNT_COLUMNS
            ),
        )
    )


def find_unknown_customers(
    customer_feed: DataFrame, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the customer ids in each feed that are missing from the customer feed, with row counts.

    The monitoring system cannot link these orphaned rows to a customer, so they would go
    unmonitored.
    """
    referenced_ids = union_all(
        df.select(lit(name).alias("feed"), "customer_id") for name, df in feeds.items()
    )
    counts = referenced_ids.groupBy("feed", "customer_id").agg(
        count("*").alias("row_count")
    )
    return anti_join(counts, customer_feed, "customer_id")
