"""Date parsing and formatting for feeds. Unparseable strings yield null instead of failing a load.

All results are independent of the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    convert_timezone,
    date_format,
    lit,
    regexp_replace,
    right,
    substring,
    timestamp_seconds,
    unix_seconds,
    upper,
    when,
)

from ledgersift.functions import ColumnLike, as_column

MONTHS = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]

# Spark accepts year 0000, but in bank data it is always a placeholder for a missing date.
_YEAR_PATTERN = r"((?!0000)\d{4})"
_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Period:
    """A half-open time interval, ``[start, end)``."""

    start: datetime
    end: datetime

    @classmethod
    def days(cls, first_day: date, last_day: date | None = None) -> Period:
        """Build a period from ``first_day`` through ``last_day`` inclusive (default: one day)."""
        end = (last_day or first_day) + timedelta(days=1)
        return cls(
            datetime.combine(first_day, time.min), datetime.combine(end, time.min)
        )

    def contains(self, column: ColumnLike) -> Column:
        """Return true if the timestamp is within the period."""
        timestamp = as_column(column)
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )

    def follows(self, column: ColumnLike) -> Column:
        """Return true if the timestamp is before the start of the period."""
        return as_column(column) < timestamp_ntz_literal(self.start)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def compact_text(day: date) -> str:
    """Format a Python date as ``yyyyMMdd``."""
    return day.strftime("%Y%m%d")


def format_compact_date(column: ColumnLike) -> Column:
    """Format a date or timestamp column as a ``yyyyMMdd`` string."""
    return date_format(as_column(column).cast("date"), "yyyyMMdd")


def compact_to_iso_date(column: ColumnLike) -> Column:
    """Reformat ``yyyyMMdd`` strings as ``yyyy-MM-dd``, including placeholders such as 00000000."""
    dash = lit("-")
    year = substring(column, 1, 4)
    month = substring(column, 5, 2)
    return concat(year, dash, month, dash, right(column, lit(2)))


def _parse_date_with_pattern(column: ColumnLike, pattern: str) -> Column:
    anchored_pattern = rf"\A{pattern}\z"
    iso_date = when(
        as_column(column).rlike(anchored_pattern),
        regexp_replace(column, anchored_pattern, "$1-$2-$3"),
    )
    return iso_date.try_cast("date")


def parse_date(column: ColumnLike, separator: str = "") -> Column:
    """Strictly parse a date made of ``yyyy``, ``MM`` and ``dd`` delimited by ``separator``."""
    return _parse_date_with_pattern(
        column, rf"\Q{separator}\E".join([_YEAR_PATTERN, r"(\d\d)", r"(\d\d)"])
    )


def parse_mixed_date(column: ColumnLike) -> Column:
    """Parse ``yyyyMMdd``, or ``yyyy-MM-dd`` with an optional time component that is ignored."""
    time_pattern = (
        r"(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?: ?[AaPp][Mm])?)?"
    )
    return coalesce(
        parse_date(column),
        _parse_date_with_pattern(
            column, rf"{_YEAR_PATTERN}-(\d\d)-(\d\d){time_pattern}"
        ),
    )


def parse_timestamp(column: ColumnLike) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``."""
    text = as_column(column)
    is_well_formed = text.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(is_well_formed, text).try_cast("timestamp_ntz")


def format_partial_date(year: Column, month: Column, day: Column) -> Column:
    """Format date parts as ``yyyyMMdd``, or return only the year if the month or day is null.

    Invalid dates yield null. The month can be a number or a three-letter English abbreviation.
    """
    month_position = array_position(lit(MONTHS), upper(month))
    month_number = when(month_position > 0, month_position.cast("string")).otherwise(
        month
    )
    dash = lit("-")
    full_date = _parse_date_with_pattern(
        concat(year, dash, month_number, dash, day), rf"{_YEAR_PATTERN}-(\d\d?)-(\d\d?)"
    )
    return when(month.isNull() | day.isNull(), year).otherwise(
        format_compact_date(full_date)
    )


def utc_to_local_time(column: ColumnLike, time_zone: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to local time in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), column)


def to_instant(column: ColumnLike) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type required by watermarks."""
    return timestamp_seconds(
        (as_column(column) - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")
    )


def from_instant(column: ColumnLike) -> Column:
    """Invert :func:`to_instant`, truncating to whole seconds."""
    return timestamp_ntz_literal(_EPOCH) + unix_seconds(column).cast("interval second")
