"""Text comparison, cleansing and recoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    rtrim,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from ledgersift.functions import ColumnLike, as_column

WHITESPACE = " \t\r\n"


def has_text(column: ColumnLike) -> Column:
    """Return true for non-blank values. Null yields null, which filters and ``when`` treat as false."""
    return rtrim(column) != ""


def null_to_empty(column: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(column, lit(""))


def match_key(column: ColumnLike) -> Column:
    """Build a comparison key that ignores case and trailing spaces, as banking systems do."""
    return upper(rtrim(column))


def number_key(column: ColumnLike) -> Column:
    """Build a join key from a customer or identity number; blanks become null and never match."""
    return when(has_text(column), match_key(column))


def without_line_breaks(column: ColumnLike) -> Column:
    """Remove CR and LF."""
    return translate(column, "\r\n", "")


def without_controls(column: ColumnLike) -> Column:
    """Remove tabs, CR and LF, which would break a delimited interface file."""
    return translate(column, "\t\r\n", "")


def one_line(column: ColumnLike) -> Column:
    """Replace consecutive line breaks with a single space and trim the result."""
    return trim(regexp_replace(column, r"[\r\n]+", " "))


def zero_pad(column: ColumnLike, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this does not truncate longer values."""
    return lpad(column, greatest(length(column), lit(width)), "0")


def zero_pad_or_null(column: ColumnLike, width: int) -> Column:
    """Left-pad with zeros; values longer than ``width`` become null instead of being truncated."""
    return when(length(column) <= width, lpad(column, width, "0"))


def to_yes_no(condition: Column) -> Column:
    """Return ``Y`` if the condition is true and ``N`` if it is false or null."""
    return when(condition, "Y").otherwise("N")


def recode(
    column: ColumnLike, mapping: Mapping, default: Column | str | int | None = None
) -> Column:
    """Map codes by exact match, returning ``default`` for unmapped codes and null."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup_map, as_column(column)), lit(default))


def mask_user_id(column: ColumnLike, actor: str) -> Column:
    """Mask a staff id with the system actor; blank and null ids become an empty string."""
    return when(has_text(column), actor).otherwise("")


def surrogate_key(column: ColumnLike, namespace: str) -> Column:
    """Build a deterministic GUID-formatted key, so task retries produce the same value."""
    digest = upper(md5(concat(lit(f"{namespace}\n"), column)))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
