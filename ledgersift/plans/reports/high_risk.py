"""Build the high-risk personal customer report: six sections and an overview."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from ledgersift.functions.dates import format_compact_date
from ledgersift.functions.flags import WATCH_FLAGS, has_any_bits
from ledgersift.functions.lists import size_or_zero
from ledgersift.functions.text import number_key, null_to_empty, to_yes_no
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.rows import explode_children
from ledgersift.runtime import concurrently, materialize
from ledgersift.sources.codebook import CodeBook
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OVERVIEW_SECTION = "overview"
DORMANT_LEVEL = 2


@dataclass(frozen=True)
class ScoreRange:
    """Inclusive range of risk scores classified as high risk."""

    lowest: float = 70
    highest: float = 99


def select_cohort(
    master_df: DataFrame, score_range: ScoreRange = ScoreRange()
) -> DataFrame:
    """Return open personal customers whose risk score is within ``score_range``."""
    return master_df.filter("record_status = 'O' AND customer_type = 'P'").filter(
        col("risk_score").between(score_range.lowest, score_range.highest)
    )


def build_filing_history(cohort_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Aggregate suspicious-activity filings for each identity number in the cohort.

    One person may have several customer records, so filings are counted across all master rows
    with the same identity number.
    """
    id_key = number_key("id_number").alias("id_number")
    filing_stats_df = (
        master_df.filter(size_or_zero("filings.filed") > 0)
        .groupBy(id_key)
        .agg(
            F.min(array_min("filings.filed")).alias("first_filed"),
            F.max(array_max("filings.filed")).alias("last_filed"),
            F.sum(size_or_zero("filings.filed")).alias("filing_count"),
        )
    )
    return filing_stats_df.join(cohort_df.select(id_key).distinct(), "id_number")


def build_profile_section(cohort_df: DataFrame, filings_df: DataFrame) -> DataFrame:
    """Return each customer's identity, risk, dormancy and filing status.

    ``filings_df`` is the output of :func:`build_filing_history`.
    """
    return _join_filings(cohort_df, filings_df).select(
        "customer_key",
        _as_spreadsheet_text("customer_no"),
        "full_name",
        "native_name",
        _as_spreadsheet_text("branch"),
        format_compact_date("opened").alias("opened"),
        null_to_empty("nationality").alias("nationality"),
        "risk_level",
        "risk_score",
        to_yes_no(col("customer_level") == DORMANT_LEVEL).alias("dormant"),
        to_yes_no(col("sar_filed")).alias("sar_filed"),
        _sar_date(),
        "suspicious",
        to_yes_no(col("offshore") == "Y").alias("offshore"),
    )


def build_open_cases_section(cohort_df: DataFrame, codes: CodeBook) -> DataFrame:
    """Return open periodic cases with their work queue.

    A customer with no open cases gets one row with null case columns.
    """
    customers_df = cohort_df.select(
        "customer_key", _as_spreadsheet_text("customer_no"), "full_name"
    )
    return customers_df.join(
        _get_open_cases_with_queue(cohort_df, codes), "customer_key", "left"
    )


def next_review(cohort_df: DataFrame) -> DataFrame:
    """Return each customer's earliest pending due-diligence review, even if it is overdue."""
    return cohort_df.select(
        "customer_key",
        _as_spreadsheet_text("customer_no"),
        "full_name",
        "risk_score",
        _next_review_date(),
    )


def build_watch_flags_section(cohort_df: DataFrame) -> DataFrame:
    """Decode the flag bitmask into Y/N columns, null for customers with no extension record."""
    flag_cols = (_watch_flag(flag_name) for flag_name in WATCH_FLAGS)
    return cohort_df.select(
        "customer_key",
        _as_spreadsheet_text("customer_no"),
        *flag_cols,
        "ext.bearer_shares",
    )


def build_occupation_section(cohort_df: DataFrame, codes: CodeBook) -> DataFrame:
    """Return occupation, job title and industry as ``code_description``, plus the employer."""
    labelled_df = _with_code_label(cohort_df, codes, "occupation")
    labelled_df = _with_code_label(labelled_df, codes, "job_title", if_unknown="")
    return _with_code_label(labelled_df, codes, "industry").select(
        "customer_key",
        _as_spreadsheet_text("customer_no"),
        "occupation_label",
        "job_title_label",
        "industry_label",
        null_to_empty("employer").alias("employer"),
    )


def build_overview_section(
    cohort_df: DataFrame, filings_df: DataFrame, codes: CodeBook
) -> DataFrame:
    """Summarize all sections in one row per customer."""
    open_cases_df = _get_open_cases_with_queue(cohort_df, codes)
    case_counts_df = open_cases_df.groupBy("customer_key").agg(
        count("*").alias("open_cases")
    )
    return (
        _with_code_label(_join_filings(cohort_df, filings_df), codes, "occupation")
        .join(case_counts_df, "customer_key", "left")
        .select(
            "customer_key",
            _as_spreadsheet_text("customer_no"),
            "risk_score",
            _sar_date(),
            "open_cases",
            _next_review_date(),
            *(
                _watch_flag(flag_name)
                for flag_name in ("pep", "blacklist", "negative_news")
            ),
            "occupation_label",
            "filing_count",
        )
        .fillna(0, ["open_cases", "filing_count"])
    )


def publish_report(
    tables: SourceTables, warehouse: Warehouse, score_range: ScoreRange
) -> int:
    """Publish all sections together from one materialized cohort, and return its row count."""
    tables.check("customer_master", "code_lookup")
    master_df = tables["customer_master"]
    codes = tables.codes
    cohort_df = materialize(
        select_cohort(master_df, score_range).drop("accounts", "parties", "filings")
    )
    # Each sort order ends in a unique column, so ties can be split across range partitions.
    score_order = [desc("risk_score"), "customer_key"]
    with warehouse.publish() as out:
        history_df = build_filing_history(cohort_df, master_df).orderBy(
            "first_filed", "id_number"
        )
        filings_df = out.replace("filings", history_df).rows
        sections = {
            OVERVIEW_SECTION: build_overview_section(cohort_df, filings_df, codes),
            "profile": build_profile_section(cohort_df, filings_df).orderBy(
                score_order
            ),
            "flags": build_watch_flags_section(cohort_df).orderBy(score_order),
            "occupation": build_occupation_section(cohort_df, codes).orderBy(
                score_order
            ),
            "cases": build_open_cases_section(cohort_df, codes).orderBy(
                "queue_name", "customer_key"
            ),
            "reviews": next_review(cohort_df).orderBy("next_review", "customer_key"),
        }
        write_tasks = (partial(out.replace, name, df) for name, df in sections.items())
        cohort_size = dict(zip(sections, concurrently(tables.spark, *write_tasks)))[
            OVERVIEW_SECTION
        ].count
    log.info(
        "reported on %d customers scored %s to %s",
        cohort_size,
        score_range.lowest,
        score_range.highest,
    )
    return cohort_size


def _as_spreadsheet_text(col_name: str) -> Column:
    """Prefix the value with an underscore so that spreadsheets preserve leading zeros."""
    return concat(lit("_"), col_name).alias(col_name)


def _join_filings(cohort_df: DataFrame, filings_df: DataFrame) -> DataFrame:
    return lookup_join(
        cohort_df.withColumn("id_number", number_key("id_number")),
        filings_df,
        "id_number",
    )


def _sar_date() -> Column:
    filing_date = format_compact_date(coalesce("first_filed", "sar_updated"))
    return when(col("sar_filed"), filing_date).otherwise("").alias("sar_date")


def _next_review_date() -> Column:
    pending_reviews = F.filter("reviews", lambda review: review["status"] == "P")
    return format_compact_date(array_min(pending_reviews["review_date"])).alias(
        "next_review"
    )


def _watch_flag(flag_name: str) -> Column:
    flag = to_yes_no(has_any_bits("ext.flag_mask", WATCH_FLAGS[flag_name]))
    return when(isnotnull("ext"), flag).alias(flag_name)


def _get_open_cases_with_queue(cohort_df: DataFrame, codes: CodeBook) -> DataFrame:
    return (
        explode_children(
            cohort_df,
            "cases",
            ["family", "batch_no", "status", "queue"],
            ["customer_key"],
        )
        .filter("family = 'PERIODIC' AND status <> 3")
        .join(codes.labels("QUEUE", "queue", "queue_name"), "queue")
        .selectExpr("customer_key", "batch_no", "status AS case_status", "queue_name")
    )


def _with_code_label(
    df: DataFrame, codes: CodeBook, col_name: str, if_unknown: str | None = None
) -> DataFrame:
    lookup_df = codes.entries(col_name.upper()).select("code", "label")
    label = when(isnull("code"), if_unknown).otherwise(
        expr("code || '_' || rtrim(label)")
    )
    joined_df = df.join(lookup_df, col(col_name) == col("code"), "left")
    return joined_df.withColumn(f"{col_name}_label", label).drop("code", "label")
