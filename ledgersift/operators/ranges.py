"""Range predicates for data skipping on tables sorted by an integer key."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

Range = tuple[int, int]

MAX_RANGES = 128
_CELL_BITS = 14


def compute_covering_ranges(
    df: DataFrame, key: str, most: int = MAX_RANGES
) -> list[Range]:
    """Return up to ``most`` ascending, inclusive ranges that cover every value of ``key``.

    The executors aggregate the keys to the min and max of about 16,000 equal-width buckets, so the
    collected data is bounded regardless of row count. The buckets are then merged across all but
    the widest gaps.
    """
    min_key, max_key = df.select(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bucket = shiftright(key, max(0, (max_key - min_key).bit_length() - _CELL_BITS))
    bounds_df = df.dropna(subset=[key]).groupBy(bucket).agg(F.min(key), F.max(key))
    _, mins, maxes = zip(*sorted(bounds_df.collect()))
    gaps = {i: mins[i] - maxes[i - 1] - 1 for i in range(1, len(mins))}
    splits = sorted(i for i in heapq.nlargest(most - 1, gaps, gaps.get) if gaps[i])
    return [
        (mins[start], maxes[end - 1])
        for start, end in zip([0, *splits], [*splits, len(maxes)])
    ]


def in_ranges(key: str, ranges: Sequence[Range]) -> Column:
    """Build a predicate that checks whether ``key`` is in one of the ascending ``ranges``.

    The predicate is a binary search tree of plain comparisons, so it can be pushed down to Parquet,
    which skips row groups and pages based on their statistics.
    """
    if not ranges:
        return lit(False)
    in_bounds = col(key).between(ranges[0][0], ranges[-1][1])
    mid = len(ranges) // 2
    return (
        in_bounds & (in_ranges(key, ranges[:mid]) | in_ranges(key, ranges[mid:]))
        if mid
        else in_bounds
    )
