"""Monitor the application event log for errors.

By default there is no watermark, so late-arriving errors are always counted. State stays small
because it is kept per time window, not per event: 288 rows a day for five-minute windows.
Passing ``lateness`` sets a watermark, which evicts the state of older windows and drops errors
that arrive too late for them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    sequence,
    when,
)

from ledgersift.functions.dates import from_instant, to_instant, timestamp_ntz_literal
from ledgersift.functions.lists import evaluate_once
from ledgersift.functions.text import one_line, recode
from ledgersift.operators.rows import create_literal_df
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming.sinks import (
    UnreadableSourceError,
    maintain_aggregate,
    await_termination,
    start,
)

log = logging.getLogger(__name__)

IS_ERROR = "event_type = 'error'"
MINUTES_PER_DAY = 24 * 60

# The exit codes that monitoring agents expect.
STATUS_CODES = {"OK": 0, "WARNING": 1, "CRITICAL": 2, "UNKNOWN": 3}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_STATUS_SCHEMA = """window_start timestamp_ntz, error_count bigint, status string, status_code int,
    latest_ts timestamp_ntz, latest_event_id bigint"""


@dataclass(frozen=True)
class Thresholds:
    """Minimum error counts per window for the WARNING and CRITICAL statuses."""

    warning: int = 1
    critical: int = 5

    def grade(self, count_col: str) -> Column:
        """Map the error count in ``count_col`` to OK, WARNING or CRITICAL."""
        count = col(count_col)
        status = when(count >= self.critical, "CRITICAL").when(
            count >= self.warning, "WARNING"
        )
        return status.otherwise("OK")


def validate_window_minutes(minutes: int) -> None:
    """Check that ``minutes`` divides a day evenly, so that windows align with every midnight."""
    if minutes < 1 or MINUTES_PER_DAY % minutes:
        raise ValueError(f"windows every {minutes} minutes do not fill a day evenly")


def compute_window_status(
    open_events: Callable[[], DataFrame],
    warehouse: Warehouse,
    minutes: int = 5,
    thresholds: Thresholds = Thresholds(),
    lateness: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return the status and latest error of every tumbling window on each day that has events.

    If the log cannot be opened or read, return a single UNKNOWN row so that a broken source is not
    reported as healthy. Any other failure, such as a failed write, is raised.
    """
    validate_window_minutes(minutes)
    agg_exprs = [
        expr(f"count_if({IS_ERROR}) AS error_count"),
        expr(f"max(if({IS_ERROR}, struct(ts, event_id), NULL)) AS latest"),
    ]
    try:
        agg_df = _aggregate_by_window(
            _open_event_stream(open_events), minutes, minutes, lateness, agg_exprs
        )
        counts_df = maintain_aggregate(
            agg_df, warehouse, f"windows_{minutes}", ["window_start"], every
        )
    except UnreadableSourceError:
        log.exception("the event log could not be read")
        unknown_row = (None, None, "UNKNOWN", STATUS_CODES["UNKNOWN"], None, None)
        return create_literal_df(warehouse.spark, [unknown_row], _STATUS_SCHEMA)

    days_df = counts_df.selectExpr(
        "to_timestamp_ntz(date(window_start)) AS day"
    ).distinct()
    minute_offsets = explode(sequence(lit(0), lit(MINUTES_PER_DAY - 1), lit(minutes)))
    windows_df = days_df.withColumn("minute", minute_offsets).selectExpr(
        "day + make_dt_interval(0, 0, minute) AS window_start"
    )
    return (
        windows_df.join(counts_df, "window_start", "left")
        .fillna(0, ["error_count"])
        .withColumn("status", thresholds.grade("error_count"))
        .select(
            "window_start",
            "error_count",
            "status",
            recode("status", STATUS_CODES).alias("status_code"),
            col("latest.ts").alias("latest_ts"),
            col("latest.event_id").alias("latest_event_id"),
        )
    )


def get_status_at(
    status_df: DataFrame, now: datetime, duration: timedelta
) -> tuple[str, str]:
    """Return the status and a one-line summary of the last complete window as of ``now``.

    ``status_df`` is the output of :func:`compute_window_status`.
    """
    window_start = col("window_start")
    is_last_complete = (window_start > timestamp_ntz_literal(now - 2 * duration)) & (
        window_start <= timestamp_ntz_literal(now - duration)
    )
    window = status_df.filter(is_last_complete | (col("status") == "UNKNOWN")).first()
    if window and window.status == "UNKNOWN":
        return window.status, "the event log could not be read"
    if not window or not window.error_count:
        return "OK", "no errors"
    summary = f"{window.error_count} errors since {window.window_start}"
    return (
        window.status,
        f"{summary}; latest event {window.latest_event_id} at {window.latest_ts}",
    )


def sliding_status(
    events: DataFrame,
    warehouse: Warehouse,
    harmless_codes: Sequence[int],
    minutes: int = 6,
    slide: int = 5,
    thresholds: Thresholds = Thresholds(),
    lateness: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute the status of sliding windows, which overlap to catch bursts that span a boundary.

    The error code is the integer ``k`` in the JSON ``props``. Errors with a code in
    ``harmless_codes`` are ignored; errors without a parsable code are counted.
    """
    validate_window_minutes(slide)
    errors_df = events.filter(IS_ERROR).filter(
        ~_parse_error_code().isin(*harmless_codes).eqNullSafe(True)
    )
    agg_df = _aggregate_by_window(
        errors_df, minutes, slide, lateness, [F.count("*").alias("error_count")]
    )
    table_name = f"sliding_windows_{minutes}_{slide}"
    windows_df = maintain_aggregate(
        agg_df, warehouse, table_name, ["window_start"], every
    )
    return windows_df.withColumn("status", thresholds.grade("error_count"))


def extract_errors(events: DataFrame) -> DataFrame:
    """Return the error events, with ``props`` flattened to a single-line ``message``."""
    message = one_line("props").alias("message")
    return events.filter(IS_ERROR).select("event_id", "ts", "user_id", message)


def collect_errors(events: DataFrame, root: str, every: str | None = None) -> DataFrame:
    """Incrementally append error events to the table under ``root``, and return that table.

    Spark's file sink coordinates each batch's file commit with the checkpoint, so errors are
    written exactly once no matter where the job stops.
    """
    errors_df = extract_errors(events)
    table_path = f"{root}/errors"
    writer = errors_df.writeStream.format("parquet").option("path", table_path)
    await_termination(start(writer, root, "errors", every))
    return events.sparkSession.read.schema(errors_df.schema).parquet(table_path)


def _open_event_stream(open_events: Callable[[], DataFrame]) -> DataFrame:
    try:
        return open_events()
    except (OSError, PySparkException) as error:
        raise UnreadableSourceError(str(error)) from error


def _parse_error_code() -> Column:
    """Parse the error code ``k`` from ``props``, returning null for malformed JSON.

    Spark ignores trailing content after a JSON value, so a sentinel element is appended. If the
    sentinel parses, the value has no trailing garbage.
    """
    json_array = concat(lit("["), "props", lit(', {"reached": true}]'))
    parsed = from_json(
        json_array, "array<struct<k bigint, reached boolean>>", _STRICT_JSON_OPTIONS
    )
    return evaluate_once(
        parsed, lambda arr: when(get(arr, 1)["reached"], get(arr, 0)["k"])
    )


def _aggregate_by_window(
    events: DataFrame,
    minutes: int,
    slide: int,
    lateness: str | None,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    timestamped_df = events.filter("ts IS NOT NULL")
    if lateness:
        timestamped_df = timestamped_df.withColumn(
            "instant", to_instant("ts")
        ).withWatermark("instant", lateness)
    time_col, to_wall_clock = ("instant", from_instant) if lateness else ("ts", col)
    window = F.window(time_col, f"{minutes} minutes", f"{slide} minutes")
    bounds = [
        to_wall_clock(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return (
        timestamped_df.groupBy(window)
        .agg(*agg_exprs)
        .select(*bounds, "*")
        .drop("window")
    )
