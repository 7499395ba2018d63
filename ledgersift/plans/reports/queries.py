"""Report queries over a directory of source tables. Jobs run here write to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.reports import filings, high_risk
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse


def high_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six-section report and return its overview, one row per high-risk customer."""
    warehouse = Warehouse.scratch(spark)
    high_risk.publish_report(
        SourceTables(spark, data_dir), warehouse, high_risk.ScoreRange()
    )
    return warehouse.read(high_risk.OVERVIEW_SECTION)


def high_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity, risk, dormancy and filing status of each high-risk customer."""
    return high_risk.build_profile_section(
        _load_cohort(spark, data_dir), high_risk_sar_history(spark, data_dir)
    )


def high_risk_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open periodic cases of high-risk customers, with each case's work queue."""
    return high_risk.build_open_cases_section(
        _load_cohort(spark, data_dir), SourceTables(spark, data_dir).codes
    )


def high_risk_next_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-risk customer's next due-diligence review."""
    return high_risk.next_review(_load_cohort(spark, data_dir))


def high_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-risk customer's blacklist, political-exposure and negative-news flags."""
    return high_risk.build_watch_flags_section(_load_cohort(spark, data_dir))


def high_risk_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupation, job title, industry and employer of each high-risk customer."""
    return high_risk.build_occupation_section(
        _load_cohort(spark, data_dir), SourceTables(spark, data_dir).codes
    )


def high_risk_sar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last filing dates and filing count per high-risk identity number."""
    master_df = SourceTables(spark, data_dir)["customer_master"]
    return high_risk.build_filing_history(high_risk.select_cohort(master_df), master_df)


def sar_alert_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings of all offshore customers as an extract for examiners."""
    tables = SourceTables(spark, data_dir)
    master_df = tables["customer_master"]
    return filings.get_customer_filings(
        master_df, master_df.filter("offshore = 'Y'"), tables.codes
    )


def _load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_risk.select_cohort(SourceTables(spark, data_dir)["customer_master"])
