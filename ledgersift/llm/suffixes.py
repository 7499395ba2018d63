"""Sample the suffixes that a sparse suffix array needs to find every long match.

Each window of ``length`` bytes selects the position with the smallest hash (a minimizer; Roberts et
al. 2004, Schleimer et al. 2003). Identical windows select the same position, so the suffixes that
start there share a prefix. Adjacent windows usually share a minimizer, which leaves about two
suffixes per ``length`` bytes.

Each passage of ``words`` whole words selects a minimizer with the same hash, so one array supports
both match types. Only passages shorter than a window can contribute additional suffixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from ledgersift.llm.words import NOT_SPACE

# ``position`` is the minimizer of the windows that start at offsets ``first`` through ``last``.
SUFFIX_SCHEMA = "prefix binary, block long, row int, position int, first int, last int"
NO_WINDOWS = 0, -1

INDEXED, MATCHED = 0, 1

_FOLD, _MULTIPLIER, _HIGH_HALF = map(
    np.uint64, (29, 0x9E3779B97F4A7C15, 0xFFFFFFFF00000000)
)
_WINDOW_BATCH_SIZE = 1 << 16
_PREFIX_CACHE_SIZE = 300_000
_CONTEXT_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds: ``length`` equal bytes for a repeat, ``words`` equal words for a passage.

    Suffixes are sorted by their first ``prefix`` bytes.
    """

    length: int = 400
    prefix: int = 32
    words: int = 51

    def __post_init__(self) -> None:
        if not 8 <= self.prefix <= min(self.length, 2 * self.words - 1):
            raise ValueError(
                "the prefix must have 8 bytes at least and fit in any match"
            )

    @property
    def spare(self) -> int:
        return self.length - self.prefix


def select_minimizers(text: bytes, rule: MatchRule) -> Iterator[tuple[int, int, int]]:
    """Yield ``position, first, last`` for each run of windows that share a minimizer."""
    num_windows = len(text) - rule.length + 1
    num_candidates = rule.spare + 1
    for offset in range(0, num_windows, _WINDOW_BATCH_SIZE):
        count = min(_WINDOW_BATCH_SIZE, num_windows - offset)
        min_hashes = _hash_positions(text, offset, count + rule.spare)
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        boundaries = np.flatnonzero(min_hashes[1:] != min_hashes[:-1])
        run_starts, run_ends = np.append(0, boundaries + 1), np.append(
            boundaries, count - 1
        )
        positions = (min_hashes[run_starts] & 0xFFFFFFFF).astype(np.int64)
        yield from zip(
            *(
                (values + offset).tolist()
                for values in (positions, run_starts, run_ends)
            )
        )


def find_passage_bounds(text: bytes, rule: MatchRule) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's start and end offsets. Words are delimited by ASCII whitespace."""
    in_word = NOT_SPACE.take(np.frombuffer(b" %b " % text, np.uint8))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    ends = boundaries[2 * rule.words - 1 :: 2]
    return boundaries[: 2 * len(ends) : 2], ends


def select_passage_minimizers(
    text: bytes, starts: np.ndarray, ends: np.ndarray, rule: MatchRule
) -> np.ndarray:
    """Return each passage's minimizer position, using its first window if it spans a full one."""
    stops = np.minimum(ends, starts + rule.length) - rule.prefix + 1
    positions = np.empty_like(starts)
    batch_start = 0
    while batch_start < len(starts):
        offset = int(starts[batch_start])
        batch_end = starts.searchsorted(offset + _WINDOW_BATCH_SIZE)
        bounds = (
            np.stack(
                [starts[batch_start:batch_end], stops[batch_start:batch_end]], axis=1
            ).ravel()
            - offset
        )
        min_hashes = np.minimum.reduceat(
            _hash_positions(text, offset, bounds[-1]), bounds[:-1]
        )[::2]
        positions[batch_start:batch_end], batch_start = (
            min_hashes & 0xFFFFFFFF
        ) + offset, batch_end
    return positions


def _hash_positions(text: bytes, offset: int, count: int) -> np.ndarray:
    """Hash the 8 bytes at each of ``count`` positions starting at ``offset``.

    Each value holds the hash in its high 32 bits and the relative position in its low 32 bits.
    """
    hashes = np.ndarray(count, "<u8", text, offset, (1,)).copy()
    hashes ^= hashes >> _FOLD
    hashes *= _MULTIPLIER
    hashes &= _HIGH_HALF
    hashes |= np.arange(count, dtype=np.uint64)
    return hashes


def sample_suffixes(
    texts: Iterable[tuple[int, int, bytes]], rule: MatchRule
) -> Iterator[tuple]:
    """Yield tagged minimizer suffixes for ``block, row, text`` rows, with a map-side combine.

    Only the first suffix with a given prefix is tagged ``INDEXED``, so a frequent passage adds one
    entry per task to the suffix array. Suffixes that share a prefix within the task are tagged
    ``MATCHED`` immediately. If their windows are also identical, a null prefix signals that only
    passages remain to be checked.
    """
    seen_prefixes: dict[bytes, tuple | None] = {}
    seen_contexts: dict[bytes, tuple | None] = {}
    for block, row, text in texts:
        duplicate_ranges: list[list[int]] = []
        suffixes = list(select_minimizers(text, rule))
        passage_positions = set(
            select_passage_minimizers(
                text, *find_passage_bounds(text, rule), rule
            ).tolist()
        )
        passage_only = passage_positions.difference(
            position for position, _, _ in suffixes
        )
        suffixes += [(position, *NO_WINDOWS) for position in sorted(passage_only)]
        for position, first, last in suffixes:
            if (
                len(seen_prefixes) > _PREFIX_CACHE_SIZE
                or len(seen_contexts) > _CONTEXT_CACHE_SIZE
            ):
                seen_prefixes, seen_contexts = {}, {}
            prefix = text[position : position + rule.prefix]
            location = block, row, position, first, last
            prefix_match = seen_prefixes.setdefault(prefix, location)
            if prefix_match is location:
                yield INDEXED, prefix, *location
                continue
            if prefix_match:
                seen_prefixes[prefix] = None
                yield MATCHED, prefix, *prefix_match

            context = text[first : last + rule.length]
            context_match = (
                location
                if position in passage_only
                else seen_contexts.setdefault(context, location)
            )
            if context_match is location:
                yield MATCHED, prefix, *location
                continue
            if context_match:
                seen_contexts[context] = None
                yield MATCHED, None, *context_match
            if position in passage_positions:
                yield MATCHED, prefix, block, row, position, *NO_WINDOWS
            if duplicate_ranges and duplicate_ranges[-1][1] + 1 == first:
                duplicate_ranges[-1][1] = last
            else:
                duplicate_ranges.append([first, last])
        for first, last in duplicate_ranges:
            yield MATCHED, None, block, row, first, first, last
