"""Find exact duplicates among the windows around suffixes that share a prefix.

To avoid all-pairs comparison, each group is recursively partitioned by the bytes common to half of
its windows, until its members are identical or only two remain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh3_128_digest

STRETCH_SCHEMA = "core binary, spare int, before binary, after binary, block long, row int, start int"
SPAN_SCHEMA = "block long, row int, start int, end int"

Span = tuple[int, int, int, int]


class Stretch(NamedTuple):
    """A run of consecutive windows in one text that all contain the ``core`` at offset ``start``.

    Each window has ``spare`` additional bytes, taken from the end of ``before`` and the beginning
    of ``after``. The core is initially a suffix's prefix and becomes a 128-bit digest when extended.
    """

    core: bytes
    spare: int
    before: bytes
    after: bytes
    block: int
    row: int
    start: int


def split(stretch: tuple, parts: int) -> Iterator[Stretch]:
    """Partition the windows by how far they extend before the core, extending each part's core."""
    core, spare, before, after, block, row, start = stretch
    width = spare // parts + 1
    for min_before in range(
        (spare - len(after)) // width * width, len(before) + 1, width
    ):
        remaining = min(width - 1, spare - min_before)
        head = len(before) - min_before
        tail = spare - min_before - remaining
        extended_core = xxh3_128_digest(
            core + before[head:] + after[:tail], seed=min_before
        )
        context = (
            before[max(head - remaining, 0) : head],
            after[tail : tail + remaining],
        )
        yield Stretch(
            extended_core, remaining, *context, block, row, start - min_before
        )


def find_repeated_spans(
    stretches: Iterable[tuple], window_length: int
) -> Iterator[Span]:
    """Yield the byte spans of duplicate windows. The input must be sorted by core and spare."""
    for _, group in groupby(stretches, key=lambda stretch: stretch[:2]):
        if len(group := list(group)) > 1:
            yield from merge_spans(
                _find_group_repeats(list(map(Stretch._make, group)), window_length)
            )


def merge_spans(spans: Iterable[Span]) -> Iterator[Span]:
    """Merge overlapping or adjacent spans and yield them in sorted order."""
    current = None
    for block, row, start, end in sorted(spans):
        if current and current[:2] == (block, row) and start <= current[3]:
            start, end = current[2], max(end, current[3])
        elif current:
            yield current
        current = block, row, start, end
    if current:
        yield current


def _find_group_repeats(group: list[Stretch], window_length: int) -> Iterator[Span]:
    def to_span(stretch: Stretch, before: int, after: int) -> Span:
        return (
            stretch.block,
            stretch.row,
            stretch.start - before,
            stretch.start + window_length - stretch.spare + after,
        )

    by_context = defaultdict(list)
    for stretch in group:
        by_context[stretch.before, stretch.after].append(stretch)
    for (before, after), duplicates in by_context.items():
        if len(duplicates) > 1:
            yield from (
                to_span(stretch, len(before), len(after)) for stretch in duplicates
            )

    distinct = [duplicates[0] for duplicates in by_context.values()]
    if len(distinct) == 2:
        first, second = distinct
        before = _common_prefix_length(first.before[::-1], second.before[::-1])
        after = _common_prefix_length(first.after, second.after)
        if before + after >= first.spare:
            yield from (to_span(stretch, before, after) for stretch in distinct)
    elif len(distinct) > 2:
        halves_by_core = defaultdict(list)
        for stretch in distinct:
            for half in split(stretch, 2):
                halves_by_core[half.core].append(half)
        for subgroup in halves_by_core.values():
            if len(subgroup) > 1:
                yield from _find_group_repeats(subgroup, window_length)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size], "big") ^ int.from_bytes(
        right[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8
