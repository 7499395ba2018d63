"""Compare the actual activity of migrated accounts with their declared expected activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
)

_ACCOUNT_KEY = ["target_no", "final_account", "application"]
_METRIC_COLUMNS = (
    "yyyymm expected_count actual_count expected_amount actual_amount exceeded".split()
)

_EXCEEDED_SQL = """
    CASE WHEN actual_count > expected_count AND actual_amount > expected_amount THEN 'BOTH'
         WHEN actual_count > expected_count THEN 'COUNT'
         WHEN actual_amount > expected_amount THEN 'AMOUNT' END"""

# Gaps and islands: in a sorted array, month number minus index is constant for consecutive months.
_STREAK_IDS_SQL = (
    "transform(months.yyyymm, (m, at) -> int(left(m, 4)) * 12 + int(right(m, 2)) - at)"
)


def find_activity_breaches(accounts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the months in which an account exceeded its expected count or amount across channels.

    ``months_running`` is the number of consecutive calendar months in breach so far. Exact duplicate
    summaries are treated as redeliveries and counted once. Summaries are first aggregated to one
    row per account and month, so each collected array is bounded by the number of months.
    """
    expected = accounts.groupBy(_ACCOUNT_KEY).agg(
        *(F.max(name).alias(name) for name in ("expected_count", "expected_amount"))
    )
    actual = (
        summaries.filter(col("yyyymm").rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z"))
        .distinct()
        .groupBy(*_ACCOUNT_KEY, "yyyymm")
        .agg(
            F.sum("total_cnt").alias("actual_count"),
            F.sum("total_amt").alias("actual_amount"),
        )
    )
    return (
        actual.join(expected, _ACCOUNT_KEY)
        .withColumn("exceeded", expr(_EXCEEDED_SQL))
        .filter("exceeded IS NOT NULL")
        .groupBy(_ACCOUNT_KEY)
        .agg(sort_array(collect_list(struct(_METRIC_COLUMNS))).alias("months"))
        .withColumn("streaks", expr(_STREAK_IDS_SQL))
        .select(*_ACCOUNT_KEY, "streaks", posexplode("months").alias("at", "month"))
        .selectExpr(
            *_ACCOUNT_KEY,
            "month.*",
            "int(at + 2 - array_position(streaks, streaks[at])) AS months_running",
        )
    )
