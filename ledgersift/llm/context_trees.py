"""Prediction by partial matching (PPM; Cleary and Witten 1984) with static counts.

Each byte is predicted from the longest preceding context in the tree. If the byte was never seen
after that context, the model codes an escape and backs off by dropping the oldest context byte,
ending at a uniform distribution over all bytes. A context's escape count is its number of distinct
successors (method C; Moffat 1990), and bytes ruled out by a longer context are excluded from the
shorter ones. The probabilities therefore sum to one, and code lengths match an arithmetic coder's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgersift.llm.words import (
    counts_to_offsets,
    run_start_mask,
    chunk_by_weight,
    get_text_buffers,
)

MAX_ORDER = 6
# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
BOUNDARY = 0xFF

_BYTES_AT_ONCE = 2 << 20


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield every byte of the texts with its context, in batches of bounded size.

    Each batch holds a slice into ``texts``, the start offset of each text in that slice, and the
    n-grams packed as ``context << 8 | byte``, with the latest context byte most significant. A long
    text spans several batches. N-grams whose byte is ``BOUNDARY`` are padding between texts.
    """
    sizes = np.diff(get_text_buffers(texts)[1]) + order
    for batch in chunk_by_weight(sizes, _BYTES_AT_ONCE):
        data, offsets = get_text_buffers(texts[batch])
        padded = np.pad(
            np.insert(data, np.repeat(offsets, order), BOUNDARY), (0, 7 - order)
        )
        int64_view = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
        for start in range(0, len(int64_view), _BYTES_AT_ONCE):
            windows = (
                int64_view[start : start + _BYTES_AT_ONCE] & (1 << 8 * (order + 1)) - 1
            )
            ngrams = (windows & (1 << 8 * order) - 1) << 8 | windows >> 8 * order
            yield batch, counts_to_offsets(sizes[batch])[:-1], ngrams


class _TreeLevel(NamedTuple):
    """Nodes at one depth. ``grams`` and ``contexts`` are sorted keys for the fields after each."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    masses: np.ndarray  # sum of a context's successor counts and its escape count
    leftovers: (
        np.ndarray
    )  # mass of the next shorter context, excluding this context's successors


@dataclass(frozen=True)
class ContextTree:
    """PPM statistics for one language, ordered from the longest contexts to the empty context."""

    levels: tuple[_TreeLevel, ...]

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build all levels from n-gram counts of full ``order``. Requires at least one n-gram."""
        levels: list[_TreeLevel] = []
        for n_dropped in range(order, -1, -1):
            level_ngrams, inverse = np.unique(
                _truncate_context(ngrams, n_dropped), return_inverse=True
            )
            totals = np.bincount(inverse, counts)
            starts = np.flatnonzero(run_start_mask(level_ngrams >> 8))
            contexts = level_ngrams[starts] >> 8
            escapes = np.diff(starts, append=len(level_ngrams))
            backoff_masses = 256 - escapes
            if levels:
                parent = levels[-1]
                excluded = parent.counts[
                    parent.grams.searchsorted(_truncate_context(level_ngrams, 1))
                ]
                parent_masses = parent.masses[
                    parent.contexts.searchsorted(contexts >> 8)
                ]
                backoff_masses = parent_masses - np.add.reduceat(excluded, starts)
            masses = np.add.reduceat(totals, starts) + escapes
            levels.append(
                _TreeLevel(
                    level_ngrams, totals, contexts, escapes, masses, backoff_masses
                )
            )
        return cls(tuple(reversed(levels)))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's byte, including escapes. Fastest on sorted input."""
        bits = np.zeros(len(ngrams))
        backoff_mass = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for level in self.levels:
            context_idx, has_context = _search_sorted_keys(level.contexts, ngrams >> 8)
            ngram_idx, has_ngram = _search_sorted_keys(level.grams, ngrams)
            mass = np.where(backoff_mass > 0, backoff_mass, level.masses[context_idx])
            symbol_count = np.where(
                has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
            )
            bits[pending] += has_context * np.log2(mass / symbol_count)
            backoff_mass = (has_context * level.leftovers[context_idx])[~has_ngram]
            ngrams = _truncate_context(ngrams[~has_ngram], 1)
            pending = pending[~has_ngram]
        bits[pending] += np.log2(backoff_mass)
        return bits


def _truncate_context(ngrams: np.ndarray, n_dropped: int) -> np.ndarray:
    return ngrams >> 8 * (n_dropped + 1) << 8 | ngrams & 0xFF


def _search_sorted_keys(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(keys.searchsorted(wanted), len(keys) - 1)
    return indices, keys[indices] == wanted
