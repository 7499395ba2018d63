"""Vectorized tokenization and hashing of Arrow text batches for the NumPy-based operators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened and dictionary-encoded."""

    vocabulary: pa.Array
    codes: np.ndarray  # each word's index in the vocabulary
    bounds: np.ndarray  # text i has the words bounds[i]:bounds[i + 1]
    starts: np.ndarray  # each word's byte offset in the concatenated texts
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, word_bytes: np.ndarray, wide_punctuation: bool = False
) -> TokenizedTexts:
    """Split texts into maximal runs of the bytes accepted by the lookup table ``word_bytes``.

    With ``wide_punctuation``, non-ASCII punctuation such as curly quotes and dashes also ends a word.
    """
    data, offsets = get_text_buffers(texts)
    in_word = word_bytes[data]
    if wide_punctuation:
        in_word[unicode_punctuation_mask(data)] = False
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    buffers = pa.py_buffer(counts_to_offsets(ends - starts)), pa.py_buffer(
        data[in_word]
    )
    words = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), bounds, starts, ends
    )


def unicode_punctuation_mask(data: np.ndarray) -> np.ndarray:
    """Return the indices of the bytes encoding U+0080-U+00BF, U+2000-U+203F and U+3000-U+303F."""
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(((data[:-1] | 1) == 0xE3) & (data[1:] == 0x80))
    return np.concatenate(
        [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts`` and have ``counts`` elements."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(*parts: np.ndarray) -> np.ndarray:
    """Combine integer arrays element-wise into order-sensitive 64-bit hashes."""
    mixed = parts[0].astype(np.uint64)
    for part in parts[1:]:
        mixed = (mixed ^ (mixed >> 29)) * _GOLDEN_RATIO_64 + part.astype(
            np.uint64, copy=False
        )
    return scramble(mixed)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    data, offsets = get_text_buffers(strings)
    lengths = np.diff(offsets)
    block_counts = lengths // 8 + 1
    block_index = expand_ranges(np.zeros_like(block_counts), block_counts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    block_sizes = np.minimum(np.repeat(lengths, block_counts) - 8 * block_index, 8)
    blocks = (
        windows[np.repeat(offsets[:-1], block_counts) + 8 * block_index]
        & masks[block_sizes]
    )
    return combine_hashes(
        np.add.reduceat(
            combine_hashes(blocks, block_index), counts_to_offsets(block_counts)[:-1]
        ),
        lengths,
    )


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices weighing at most ``max_weight``. A heavier item gets its own slice."""
    cumulative = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative, cumulative[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield size-limited slices of whole texts, so task memory is independent of Spark's batch size."""
    return chunk_by_weight(np.diff(get_text_buffers(texts)[1]) + 1, max_bytes)


def build_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def pack_uint32(numbers: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of each number into one binary value, byte-shuffled to compress well."""
    byte_planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.array([byte_planes.tobytes()], pa.binary())


def unpack_uint32(packed: pa.Array) -> np.ndarray:
    byte_planes = np.frombuffer(packed[0].as_py(), np.uint8).reshape(4, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<u4")
