"""Update the due-diligence review schedule of migrated customers to reflect their risk level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ledgersift.functions.dates import parse_date
from ledgersift.functions.flags import risk_rank
from ledgersift.operators.changes import update_where
from ledgersift.operators.rows import union_all
from ledgersift.plans.migration.customers import (
    explode_mapped_items,
    get_target_customers,
)
from ledgersift.runtime import materialize
from ledgersift.stamp import Stamp

PENDING, LAPSED = "P", "L"


def merged_reviews(
    buffer: DataFrame,
    key_map: DataFrame,
    customers: DataFrame,
    reviews: DataFrame,
    stamp: Stamp,
) -> DataFrame:
    """Return all reviews of the migrated customers after the merge, each with its ``outcome``.

    A customer without a pending review gets one at the earliest staged date (SEEDED). Otherwise,
    if a staged rating is above the customer's risk level and has an earlier review date, the
    pending reviews are marked lapsed (CLOSED) and replaced by a new one (ADVANCED). All other
    reviews are unchanged (KEPT).

    ``customers`` must contain the pre-merge risk levels, since no staged rating can exceed the
    merged level.
    """
    new_reviews = materialize(_build_new_reviews(buffer, key_map, customers, reviews))
    rescheduled = new_reviews.filter("outcome = 'ADVANCED'").selectExpr(
        "customer_key", "true AS advanced"
    )
    should_close = col("advanced") & (col("status") == PENDING)
    existing = (
        reviews.join(get_target_customers(key_map), "customer_key")
        .join(rescheduled, "customer_key", "left")
        .withColumn("outcome", lit("KEPT"))
    )
    closed_values = {"status": LAPSED, "outcome": "CLOSED", **stamp.columns("changed")}
    existing = update_where(existing, should_close, closed_values).drop("advanced")
    inserts = new_reviews.withColumns(
        {"status": lit(PENDING), **stamp.columns("changed")}
    )
    return union_all([existing, inserts])


def _build_new_reviews(
    buffer: DataFrame, key_map: DataFrame, customers: DataFrame, reviews: DataFrame
) -> DataFrame:
    staged_reviews = (
        explode_mapped_items(buffer, key_map, "risks", "risk_level", "review_date")
        .groupBy("customer_key", "target_no", risk_rank("risk_level").alias("rank"))
        .agg(F.min(parse_date("review_date", "-")).alias("review_date"))
        .filter("review_date IS NOT NULL")
    )
    pending_reviews = (
        reviews.filter(col("status") == PENDING)
        .groupBy("customer_key")
        .agg(F.max("review_date").alias("last_pending"), lit(True).alias("has_pending"))
    )
    has_no_pending = col("has_pending").isNull()
    should_reschedule = (col("rank") > risk_rank("risk_level")) & expr(
        "review_date < last_pending"
    )
    return (
        staged_reviews.join(pending_reviews, "customer_key", "left")
        .join(customers.select("customer_key", "risk_level"), "customer_key", "left")
        .filter(has_no_pending | should_reschedule)
        .withColumn("outcome", when(has_no_pending, "SEEDED").otherwise("ADVANCED"))
        .groupBy("customer_key", "target_no", "outcome")
        .agg(F.min("review_date").alias("review_date"))
    )
