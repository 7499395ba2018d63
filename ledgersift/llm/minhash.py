"""Compute MinHash LSH bands and exact overlaps for the word n-gram sets of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.words import (
    NOT_SPACE,
    combine_hashes,
    distinct,
    expand_ranges,
    hash_strings,
    build_list_array,
    counts_to_offsets,
    run_start_mask,
    scramble,
    split_words,
)

_MATRIX_COLUMNS = 8192


@dataclass(frozen=True)
class LshBanding:
    """Two texts are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(
        cls, similarity: float, recall: float, max_hashes: int
    ) -> LshBanding:
        """Choose the most rows per band that still reach ``recall``, minimizing false positives."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity}"
        )


def ngram_hashes(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased word n-grams and the n-gram count per text.

    A text with at least one word but fewer than ``ngram_size`` yields one n-gram of all its words.
    """
    words = split_words(pc.utf8_lower(texts), NOT_SPACE)
    counts = np.where(words.counts > 0, np.maximum(words.counts - ngram_size + 1, 1), 0)
    offsets = words.bounds[:-1] + ngram_size * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + ngram_size * len(texts), np.uint64)
    padded[expand_ranges(offsets, words.counts)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    starts = expand_ranges(offsets, counts)
    return (
        combine_hashes(*(padded[starts + step] for step in range(ngram_size))),
        counts,
    )


def ngram_hash_sets(texts: pa.Array, ngram_size: int) -> pa.Array:
    """Return the list of distinct n-gram hashes for each text."""
    hashes, counts = ngram_hashes(texts, ngram_size)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    hashes = hashes[np.lexsort((hashes, text_ids))]
    is_first = run_start_mask(hashes) | run_start_mask(text_ids)
    return build_list_array(
        np.bincount(text_ids[is_first], minlength=len(texts)),
        hashes[is_first].view(np.int64),
    )


def band_hashes(texts: pa.Array, ngram_size: int, banding: LshBanding) -> pa.Array:
    """Return each text's LSH buckets, one per band, or an empty list if it has no words."""
    hashes, counts = ngram_hashes(texts, ngram_size)
    values = (hashes >> 32).astype(np.uint32)
    offsets = counts_to_offsets(counts)[:-1][counts > 0]
    factors = (scramble(np.arange(banding.bands * banding.rows)) >> 32).astype(
        np.uint32
    ) | 1
    signatures = np.stack(
        [np.minimum.reduceat(values * factor, offsets) for factor in factors], axis=1
    )
    rows = np.split(scramble(signatures), banding.rows, axis=1)
    buckets = combine_hashes(*rows, np.arange(banding.bands)).ravel().view(np.int64)
    return build_list_array(banding.bands * (counts > 0), buckets)


def compute_pairwise_overlaps(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of n-gram set intersection and union sizes, valid only off the diagonal."""
    (ngram_ids, text_ids), num_texts = _build_ngram_postings(texts, ngram_size), len(
        texts
    )
    set_sizes = np.bincount(text_ids, minlength=num_texts)

    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    columns = np.cumsum(run_start_mask(ngram_ids[is_shared])) - 1
    text_ids = text_ids[is_shared]
    intersection = np.zeros((num_texts, num_texts), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        membership = np.zeros((num_texts, columns[chunk][-1] - start + 1), np.float32)
        membership[text_ids[chunk], columns[chunk] - start] = 1
        intersection += (membership @ membership.T).astype(np.int64)
    return intersection, set_sizes[:, None] + set_sizes - intersection


def compute_consensus_overlaps(
    texts: pa.Array, ngram_size: int, is_voter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's intersection and union with the consensus n-gram set.

    The consensus holds the n-grams that occur in a majority of the texts flagged by ``is_voter``.
    """
    ngram_ids, text_ids = _build_ngram_postings(texts, ngram_size)
    in_consensus = 2 * np.bincount(ngram_ids, is_voter[text_ids]) > is_voter.sum()
    intersection = np.bincount(text_ids[in_consensus[ngram_ids]], minlength=len(texts))
    return (
        intersection,
        np.bincount(text_ids, minlength=len(texts)) + in_consensus.sum() - intersection,
    )


def _build_ngram_postings(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram id, text index) pairs as parallel arrays, sorted by n-gram."""
    hashes, counts = ngram_hashes(texts, ngram_size)
    ngram_ids = np.unique(hashes, return_inverse=True)[1]
    num_texts = len(texts)
    return np.divmod(
        distinct(ngram_ids * num_texts + np.repeat(np.arange(num_texts), counts)),
        num_texts,
    )
