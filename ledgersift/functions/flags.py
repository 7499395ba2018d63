"""Watch-flag bitmasks, nullable boolean flags and risk levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit

from ledgersift.functions import ColumnLike, as_column
from ledgersift.functions.text import recode

# Bit values in the watch-flag bitmask of a customer or related party.
WATCH_FLAGS = {
    "blacklist": 1,
    "pep": 2,
    "negative_news": 4,
    "foreign_pep": 8,
    "local_pep": 16,
    "foreign_org_pep": 32,
    "former_pep": 64,
    "pep_associate": 128,
}

# Risk levels from low to high. Any other value is unrated.
RISK_RANKS = {"L": 1, "M": 2, "H": 3}
UNRATED = 0


def has_any_bits(column: ColumnLike, mask: Column | int) -> Column:
    """Return true if any bit of ``mask`` is set in the value."""
    return as_column(column).bitwiseAND(mask) != 0


def null_to_zero(column: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def combine_masks(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the bitwise OR of two masks, treating null as 0 so that it does not propagate."""
    return null_to_zero(left).bitwiseOR(null_to_zero(right))


def combine_flags(left: ColumnLike, right: ColumnLike) -> Column:
    """Return true if either flag is true, null if both are null, and false otherwise."""
    return greatest(left, right)


def risk_rank(level: ColumnLike) -> Column:
    """Map a risk level to a numeric rank for comparison and aggregation."""
    return recode(level, RISK_RANKS, UNRATED)


def risk_level(rank: ColumnLike) -> Column:
    """Invert :func:`risk_rank`, returning null for unrated."""
    return recode(rank, {rank_value: level for level, rank_value in RISK_RANKS.items()})
