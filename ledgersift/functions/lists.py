"""Shuffle-free operations on nested records stored in array columns.

All functions run in at most O(n log n) time in the array length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    concat_ws,
    exists,
    get,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgersift.functions import ColumnLike
from ledgersift.functions.text import has_text, recode

SortKey = Callable[[Column], Sequence[Column]]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if used per element."""
    return transform(array(value), func)[0]


def size_or_zero(items: ColumnLike) -> Column:
    """Return the array length, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def select_item_fields(items: str, fields: Sequence[str]) -> Column:
    """Project an array of structs to ``fields``, enabling nested column pruning in Parquet scans."""
    return arrays_zip(*(f"{items}.{field}" for field in fields)).alias(items)


def _attach_sort_keys(items: ColumnLike, key: SortKey) -> Column:
    def to_sortable_struct(item: Column, position: Column) -> Column:
        key_cols = [
            key_col.alias(f"key_{index}") for index, key_col in enumerate(key(item))
        ]
        return struct(*key_cols, position.alias("position"), item.alias("item"))

    return transform(items, to_sortable_struct)


def least_item(items: ColumnLike, key: SortKey) -> Column:
    """Return the element with the minimum key (first on ties), or null for a null or empty array."""
    return array_min(_attach_sort_keys(items, key))["item"]


def greatest_item(items: ColumnLike, key: SortKey) -> Column:
    """Return the element with the maximum key (last on ties), or null for a null or empty array."""
    return array_max(_attach_sort_keys(items, key))["item"]


def distinct_items(items: ColumnLike) -> Column:
    """Sort and deduplicate an array. Avoids ``array_distinct``, which is quadratic on structs."""

    def drop_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (i == 0) | ~item.eqNullSafe(get(sorted_items, i - 1)),
        )

    return evaluate_once(sort_array(items), drop_adjacent_duplicates)


def join_non_null(items: ColumnLike, separator: str) -> Column:
    """Concatenate the non-null elements in array order, or return null if there are none."""
    return when(
        exists(items, lambda item: item.isNotNull()), concat_ws(separator, items)
    )


def _split(text: ColumnLike, separator: str) -> Column:
    return split(text, rf"\Q{separator}\E")


def tokens(text: ColumnLike, separator: str = "|") -> Column:
    """Split a delimited string into non-blank tokens, without trimming or deduplicating them."""
    return F.filter(_split(text, separator), has_text)


def recode_tokens(
    text: ColumnLike, mapping: Mapping[str, str], old_separator: str, new_separator: str
) -> Column:
    """Recode each token and rejoin with ``new_separator``; unmapped tokens pass through."""
    return array_join(
        transform(_split(text, old_separator), lambda t: recode(t, mapping, t)),
        new_separator,
    )
