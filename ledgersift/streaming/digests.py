"""Publish a JSON digest of each time window's errors, for dashboards and webhooks.

Spark has no streaming top-N aggregate, and collecting a whole window would not scale to an error
storm. Each micro-batch is therefore reduced to its latest errors per window, and those are merged
with the stored digests for the same days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from ledgersift.operators.rows import top_n_per_key, union_all
from ledgersift.sources.folders import StorageFormat
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming.errors import validate_window_minutes, extract_errors
from ledgersift.streaming.sinks import DayPartitionedTable

DIGESTS_TABLE = "error_digests"

_WINDOW_KEYS = ["window_minutes", "window_start"]
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_DIGEST_STORAGE = StorageFormat("json", options=_JSON_OPTIONS)
_DIGEST_SCHEMA = """window_minutes int, window_start timestamp_ntz, status string, error_count bigint,
    newest_ids string, digest string,
    newest array<struct<ts: timestamp_ntz, event_id: bigint, user_id: bigint, message: string>>"""

# Column order matters: errors are sorted by these columns to find the latest.
_ERROR_COLUMNS = ["ts", "event_id", "user_id", "message"]

_DIGEST_EXPR = """named_struct(
    'Status', status,
    'ErrorCount', error_count,
    'CheckWindow', window_minutes || ' minutes',
    'Timestamp', window_start + make_dt_interval(0, 0, window_minutes),
    'Errors', transform(newest, e -> named_struct(
        'TimeCreated', e.ts, 'Id', e.event_id, 'ProviderName', e.user_id, 'Message', e.message)))"""


def maintain_window_digests(
    events: DataFrame,
    warehouse: Warehouse,
    window_sizes: Sequence[int] = (5, 60),
    max_errors: int = 10,
    critical_from: int = 6,
    every: str | None = None,
) -> DataFrame:
    """Upsert a JSON ``digest`` for each window with errors, for all ``window_sizes`` (minutes)."""
    for minutes in window_sizes:
        validate_window_minutes(minutes)

    def update_digests(errors_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return _render_digests(
            _merge_summaries(
                _summarize_windows(errors_df, window_sizes, max_errors),
                existing_df,
                max_errors,
            ),
            critical_from,
        )

    table = DayPartitionedTable(
        warehouse,
        DIGESTS_TABLE,
        _WINDOW_KEYS[::-1],
        StructType.fromDDL(_DIGEST_SCHEMA),
        _DIGEST_STORAGE,
    )
    timestamped_df = extract_errors(events).filter("ts IS NOT NULL")
    return table.maintain(timestamped_df, "ts", every, update_digests).drop("newest")


def _summarize_windows(
    errors_df: DataFrame, window_sizes: Sequence[int], max_errors: int
) -> DataFrame:
    start_minute = "(hour(ts) * 60 + minute(ts)) DIV window_minutes * window_minutes"
    window_start = expr(
        f"to_timestamp_ntz(date(ts)) + make_dt_interval(0, 0, int({start_minute}))"
    )
    exploded_df = errors_df.withColumn(
        "window_minutes", explode(lit(sorted(set(window_sizes))))
    )
    windowed_df = exploded_df.withColumn("window_start", window_start)
    ranked_df = top_n_per_key(
        windowed_df,
        _WINDOW_KEYS,
        [desc(name) for name in _ERROR_COLUMNS],
        max_errors,
        "rank",
    )
    latest_df = ranked_df.select(*_WINDOW_KEYS, struct(*_ERROR_COLUMNS).alias("error"))
    return (
        union_all([latest_df, windowed_df.groupBy(_WINDOW_KEYS).count()])
        .groupBy(_WINDOW_KEYS)
        .agg(
            F.sum("count").alias("error_count"),
            sort_array(collect_list("error"), asc=False).alias("newest"),
        )
    )


def _merge_summaries(
    summaries_df: DataFrame, existing_df: DataFrame, max_errors: int
) -> DataFrame:
    previous_df = existing_df.selectExpr(
        *_WINDOW_KEYS, "error_count AS count_before", "newest AS newest_before"
    )
    merged_errors = expr(
        "sort_array(concat(newest, coalesce(newest_before, array())), false)"
    )
    return summaries_df.join(previous_df, _WINDOW_KEYS, "left").select(
        *_WINDOW_KEYS,
        expr("error_count + coalesce(count_before, 0) AS error_count"),
        F.slice(merged_errors, 1, max_errors).alias("newest"),
    )


def _render_digests(summaries_df: DataFrame, critical_from: int) -> DataFrame:
    status = when(col("error_count") >= critical_from, "Critical").otherwise("Warning")
    return summaries_df.withColumn("status", status).select(
        *_WINDOW_KEYS,
        "status",
        "error_count",
        concat_ws(",", col("newest.event_id").cast("array<string>")).alias(
            "newest_ids"
        ),
        to_json(expr(_DIGEST_EXPR), _JSON_OPTIONS).alias("digest"),
        "newest",
    )
