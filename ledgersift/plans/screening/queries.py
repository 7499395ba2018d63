"""Screening queries over a directory of source tables. Jobs run here write to a scratch warehouse."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.dates import Period
from ledgersift.operators.similarity import SPELLING_TOLERANCE, Tolerance
from ledgersift.plans.messages.fields import parse_message_fields
from ledgersift.plans.screening import alerts, names, replays, rescreening, scoring
from ledgersift.plans.screening.replays import Replays
from ledgersift.plans.watchlist import sync
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse
from ledgersift.stamp import DEFAULT_RUN_DATE, Stamp, processing_date

_DEFAULT_PROCESSING_DATE = processing_date(DEFAULT_RUN_DATE)
LAST_MONTH = Period.days(
    _DEFAULT_PROCESSING_DATE.replace(day=1), _DEFAULT_PROCESSING_DATE
)
LAST_TEN_DAYS = Period.days(
    DEFAULT_RUN_DATE - timedelta(days=10), _DEFAULT_PROCESSING_DATE
)
# One replay on the run date and one on the day after.
DAILY_REPLAYS = Replays(
    Period.days(DEFAULT_RUN_DATE), Period.days(DEFAULT_RUN_DATE + timedelta(1))
)


def screening_run_hits(
    spark: SparkSession, data_dir: str, runs: Replays = DAILY_REPLAYS
) -> DataFrame:
    """Return the distinct hits of two replays, including messages with no hits."""
    return replays.get_distinct_hits(_load_messages(spark, data_dir), runs)


def screening_diff(
    spark: SparkSession, data_dir: str, runs: Replays = DAILY_REPLAYS
) -> DataFrame:
    """Return the hits that appear in only one of the two replays."""
    return replays.one_sided_hits(_load_messages(spark, data_dir), runs)


def screening_diff_status(
    spark: SparkSession, data_dir: str, runs: Replays = DAILY_REPLAYS
) -> DataFrame:
    """Classify each message and listed entity of two replays as identical, changed, new or missing."""
    return replays.classify_entity_changes(_load_messages(spark, data_dir), runs)


def replay_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    live: Period = LAST_MONTH,
    runs: Replays = DAILY_REPLAYS,
) -> DataFrame:
    """Return the live messages that a replay did not send, failed on or screened more than once."""
    return replays.find_coverage_gaps(_load_messages(spark, data_dir), live, runs)


def message_result_summary(
    spark: SparkSession, data_dir: str, runs: Replays = DAILY_REPLAYS
) -> DataFrame:
    """Return the submitted, succeeded and failed message counts and elapsed time per replay."""
    warehouse = Warehouse.scratch(spark)
    replays.publish_results(_load_messages(spark, data_dir), runs, warehouse)
    return warehouse.read(replays.SUMMARY)


def alert_hotspots(
    spark: SparkSession, data_dir: str, period: Period = LAST_MONTH
) -> DataFrame:
    """Return the ten most frequent trigger terms per message field."""
    return alerts.get_top_trigger_terms(_load_messages(spark, data_dir), period)


def alert_term_reach_approx(
    spark: SparkSession, data_dir: str, period: Period = LAST_MONTH
) -> DataFrame:
    """Estimate the number of distinct party names and listed entities per trigger term."""
    return alerts.estimate_term_reach(_load_messages(spark, data_dir), period)


def screening_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the screening engine's daily latency percentiles."""
    return alerts.estimate_latency_percentiles(_load_messages(spark, data_dir))


def false_hit_scoring(
    spark: SparkSession, data_dir: str, period: Period = LAST_TEN_DAYS
) -> DataFrame:
    """Predict each recent alert's true-hit probability with a model trained on earlier verdicts."""
    warehouse = Warehouse.scratch(spark)
    scoring.train_and_score(_load_messages(spark, data_dir), period, warehouse)
    return warehouse.read(scoring.SCORES)


def wire_party_list_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wires of any date whose originator or beneficiary is on a live watchlist."""
    tables = SourceTables(spark, data_dir)
    return names.match_wire_parties(tables["core_txn"], tables["list_entry"])


def customer_name_screening(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = SPELLING_TOLERANCE
) -> DataFrame:
    """Return customers and related parties whose name fuzzy-matches a live watchlist entry."""
    tables = SourceTables(spark, data_dir)
    party_dfs = tables["core_customer"], tables["customer_alias"]
    matches_df = names.screen_customers(
        *party_dfs, tables["list_entry"], tables.codes, tolerance
    )
    return matches_df.drop("entity_id", "lists")


def watchlist_sync_rescreening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name matches raised or cleared by a watchlist sync."""
    tables = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    targets = sync.build_list_targets(sync.HEAD_OFFICE_PROFILE)
    return rescreening.sync_and_screen(
        tables, warehouse, targets, Stamp(), allow_empty=True
    )


def payment_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the reference, amount and party names from each raw text or XML payment message."""
    return parse_message_fields(_load_messages(spark, data_dir))


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir)["payment_message"]
