"""Feed queries over a directory of source tables. Jobs run here write to a scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.dates import compact_text
from ledgersift.operators.rows import union_all
from ledgersift.plans.feeds import credit, customers, delivery, parties, transactions
from ledgersift.plans.feeds.layouts import ACCOUNT_INTERFACES
from ledgersift.plans.feeds.party_sync import sync_parties
from ledgersift.plans.feeds.rates import get_latest_rates
from ledgersift.plans.feeds.wire_totals import (
    MONTHLY_TOTALS_TABLE,
    publish_monthly_totals,
)
from ledgersift.runtime import create_scratch_dir
from ledgersift.sources.csv_files import read_text_csv
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse
from ledgersift.stamp import DEFAULT_RUN_DATE, Stamp, processing_date


def daily_feed_batch(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Deliver the seven daily feeds and return their control totals."""
    tables = SourceTables(spark, data_dir)
    output_dir = create_scratch_dir(spark, "trial")
    return delivery.deliver_feeds(tables, output_dir, run_date)


def account_interface_delivery(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    deliveries: int = 2,
) -> DataFrame:
    """Deliver the three account feeds ``deliveries`` times and read them back as plain CSV."""
    output_dir = create_scratch_dir(spark, "trial")
    layouts = ACCOUNT_INTERFACES.items()
    targets = {name: (layout, f"{output_dir}/{name}") for name, layout in layouts}
    for _ in range(deliveries):
        delivery.deliver_csv(SourceTables(spark, data_dir), run_date, targets)
    return union_all(
        read_text_csv(spark, path, layout.fields)
        .fillna("")
        .selectExpr(f"'{name}' AS feed", "*")
        for name, (layout, path) in targets.items()
    )


def customer_activity_status(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the open or closed status of each core customer."""
    statuses = customers.with_activity_status(
        *_load_customer_tables(spark, data_dir), run_date
    )
    return statuses.select("customer_seq", "customer_id", "record_status")


def customer_product_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each core customer's active deposits and qualifying credit lines."""
    holdings = customers.with_holdings(*_load_customer_tables(spark, data_dir))
    return holdings.select(
        "customer_seq", "deposit_count", "facility_count", "has_products"
    )


def customer_classification(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each core customer's monitoring class, status and segment."""
    holdings = customers.with_holdings(*_load_customer_tables(spark, data_dir))
    classified = customers.with_classification(holdings, run_date)
    return classified.select(
        "customer_seq", "customer_class", "record_status", "segment"
    )


def customer_feed_classified(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return core customers in the customer feed layout."""
    return customers.classified_feed(*_load_customer_tables(spark, data_dir), run_date)


def customer_feed_multi_source(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Deliver core and private-bank customers as one numbered feed and read it back."""
    return _deliver_and_read_feed(
        spark, data_dir, run_date, "customer_feed_multi_source"
    )


def shareholder_feed(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return directors and shareholders in the related-party feed layout."""
    return parties.shareholder_feed(
        SourceTables(spark, data_dir)["core_customer"], run_date
    )


def joint_account_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the members of each joint account to each other and to the account."""
    return parties.link_joint_parties(SourceTables(spark, data_dir)["core_customer"])


def joint_holder_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network of active joint accounts that each joint holder belongs to."""
    return parties.joint_networks(SourceTables(spark, data_dir)["core_customer"])


def related_party_feed(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Deliver shareholders, joint holders and external parties as one feed and read it back."""
    return _deliver_and_read_feed(spark, data_dir, run_date, "related_party_feed")


def stale_related_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parties that are still monitored although the core system removed or closed them."""
    tables = SourceTables(spark, data_dir)
    shareholders = shareholder_feed(spark, data_dir)
    return parties.find_stale_parties(
        tables["customer_master"], tables["core_customer"], shareholders
    )


def related_party_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync monitored parties with the shareholder feed and return each with its outcome."""
    return sync_parties(
        SourceTables(spark, data_dir), Warehouse.scratch(spark), Stamp()
    )


def latest_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest USD book rate for each currency."""
    return get_latest_rates(SourceTables(spark, data_dir).codes)


def cash_account_feed(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return current and savings accounts in the account feed layout."""
    return _build_feed(spark, data_dir, run_date, "cash_account_feed")


def time_deposit_feed(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return time-deposit certificates in the account feed layout."""
    return _build_feed(spark, data_dir, run_date, "time_deposit_feed")


def loan_feed(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return loans and export bills in the loan feed layout."""
    return _build_feed(spark, data_dir, run_date, "loan_feed")


def wire_feed(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the previous day's wires in the wire feed layout."""
    return _build_feed(spark, data_dir, run_date, "wire_feed")


def wire_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly wire totals in USD: overall, domestic and foreign."""
    warehouse = Warehouse.scratch(spark)
    publish_monthly_totals(SourceTables(spark, data_dir), warehouse)
    return warehouse.read(MONTHLY_TOTALS_TABLE)


def other_transaction_feed(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return loan and special-ledger vouchers with their inflow and outflow amounts."""
    return _build_feed(spark, data_dir, run_date, "other_transaction_feed")


def voucher_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily voucher counts after excluding wires by anti-join and by ``NOT IN``."""
    return transactions.wire_exclusion_audit(SourceTables(spark, data_dir)["core_txn"])


def unrated_wire_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wires with no exchange rate by day and currency."""
    tables = SourceTables(spark, data_dir)
    return transactions.find_wires_missing_rates(
        tables["core_txn"], get_latest_rates(tables.codes)
    )


def feed_unknown_customers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find customer IDs that the daily feeds reference but that are missing from the customer feed."""
    feeds = {
        name: _build_feed(spark, data_dir, run_date, name)
        for name in delivery.DAILY_FEEDS
    }
    return delivery.find_unknown_customers(feeds.pop("customer_feed_classified"), feeds)


def credit_assessment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit assessments from three form versions, with probabilities of default and reasons."""
    tables = SourceTables(spark, data_dir)
    return credit.assessment_feed(tables["core_customer"], tables.codes)


def latest_financial_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of each company's latest full-year statement."""
    return credit.latest_statement_items(SourceTables(spark, data_dir)["core_customer"])


def collateral_facility_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every secured credit line with all of its descendants."""
    tables = SourceTables(spark, data_dir)
    return credit.facility_tree(tables["facility_node"], tables.codes)


def collateral_loan_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collateral item with every outstanding loan that it secures."""
    tables = SourceTables(spark, data_dir)
    return credit.loan_exposure(
        tables["facility_node"],
        tables["core_account"],
        tables["core_customer"],
        tables.codes,
    )


def _load_customer_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = SourceTables(spark, data_dir)
    return [tables["core_customer"], tables["core_account"], tables["facility_node"]]


def _build_feed(
    spark: SparkSession, data_dir: str, run_date: date, feed: str
) -> DataFrame:
    return delivery.FEEDS[feed].rows(SourceTables(spark, data_dir), run_date)


def _deliver_and_read_feed(
    spark: SparkSession, data_dir: str, run_date: date, feed: str
) -> DataFrame:
    tables = SourceTables(spark, data_dir)
    output_dir = create_scratch_dir(spark, "trial")
    delivery.deliver_feeds(tables, output_dir, run_date, [feed])
    delivered = spark.read.parquet(delivery.delivery_folder(output_dir, run_date, feed))
    return delivered.drop("processing_date")
