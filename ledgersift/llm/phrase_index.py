"""A positional inverted index of a corpus, supporting exact phrase and proximity search.

The index is partitioned by document. Each row is a *segment*: the term dictionary and posting lists
for a few megabytes of whole documents. As a result, indexing and searching need no shuffle,
frequent terms cannot cause task skew, and the persisted index can be reused across searches.

Tokens are runs of digits, letters and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from ledgersift.llm.frames import valid_utf8_text
from ledgersift.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    distinct,
    expand_ranges,
    build_list_array,
    counts_to_offsets,
    chunk_by_weight,
    split_words,
    chunk_texts,
)
from ledgersift.runtime import create_scratch_dir

_SEGMENT_SCHEMA = (
    "doc_ids array<long>, text_hashes array<long>, lengths array<long>, terms array<string>,"
    " counts array<int>, postings binary"
)
_MATCH_SCHEMA = (
    "segment long, row long, doc_id long, item_id string, start long, end long"
)

# Each row is megabytes in size, so Parquet must check its buffer size after every row.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_WINDOW_BATCH_SIZE = 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 20
_LOW_32_BITS_MASK = (1 << 32) - 1


def build_index(
    documents: DataFrame, path: str | None = None, segment_bytes: int = 8 << 20
) -> DataFrame:
    """Index every token in the ``text`` column, write the segments to ``path`` and return them.

    ``path`` must not exist yet and defaults to a scratch directory. A persisted index can be read
    back as plain Parquet.
    """
    spark = documents.sparkSession
    path = path or f"{create_scratch_dir(spark, 'phrase-index')}/segments"

    def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], segment_bytes):
                yield _segment(batch[chunk])

    texts_df = documents.select(
        *document_key_columns(), valid_utf8_text().alias("text")
    )
    segments_df = texts_df.mapInArrow(index_texts, _SEGMENT_SCHEMA)
    index_df = segments_df.withColumn("segment", monotonically_increasing_id())
    index_df.write.options(**_WRITER_OPTIONS).parquet(path)
    return spark.read.schema(index_df.schema).parquet(path)


def document_key_columns() -> list[Column]:
    """Return the join keys, ``doc_id`` and ``text_hash``, linking index entries to source rows."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``segment, row, doc_id, text_hash, n_words`` for each indexed document.

    ``segment`` and ``row`` together distinguish duplicate rows.
    """
    entries = posexplode(arrays_zip("doc_ids", "text_hashes", "lengths")).alias(
        "row", "entry"
    )
    entries_df = index.select("segment", entries).selectExpr(
        "segment", "bigint(row)", "entry.*"
    )
    return entries_df.toDF("segment", "row", "doc_id", "text_hash", "n_words")


@dataclass(frozen=True)
class PhraseWindows:
    """Sliding token windows over a set of items.

    Storage is four bytes per token, because windows are only materialized at search time.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    width: int

    @classmethod
    def windows(cls, item_ids: pa.Array, texts: pa.Array, width: int) -> PhraseWindows:
        """Build all windows of ``width`` tokens. A shorter, non-empty item is a single window."""
        words = _tokenize(texts)
        return cls(
            item_ids,
            words.vocabulary,
            words.codes.astype(np.int32),
            words.bounds,
            width,
        )

    def spelled_in(
        self, terms: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of the windows whose tokens all appear in ``terms``.

        Each batch holds the windows' item indices, their tokens' indices in ``terms``, and the
        tokens' offsets within the window. Short windows are padded by repeating the last token.
        """
        code_to_term_id = (
            pc.index_in(self.vocabulary, terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for batch_start in range(0, len(self.codes), _WINDOW_BATCH_SIZE):
            term_ids = code_to_term_id[
                self.codes[batch_start : batch_start + _WINDOW_BATCH_SIZE + self.width]
            ]
            starts = np.flatnonzero(term_ids[:_WINDOW_BATCH_SIZE] >= 0)
            items = np.searchsorted(self.bounds, batch_start + starts, "right") - 1
            lengths = np.minimum(
                self.bounds[items + 1] - batch_start - starts, self.width
            )
            is_complete = (lengths == self.width) | (
                self.bounds[items] == batch_start + starts
            )
            missing_cumsum = counts_to_offsets(term_ids < 0)
            is_candidate = is_complete & (
                missing_cumsum[starts + lengths] == missing_cumsum[starts]
            )
            offsets = np.minimum(np.arange(self.width), lengths[is_candidate, None] - 1)
            yield items[is_candidate], term_ids[
                starts[is_candidate, None] + offsets
            ], offsets


def search(index: DataFrame, phrases: PhraseWindows, slop: int = 0) -> DataFrame:
    """Return matches as ``segment, row, doc_id, item_id`` and token offsets ``start, end``.

    A phrase matches if its tokens appear in order with at most ``slop`` other tokens among them.
    Overlapping matches for the same item may be merged into a single row.
    """

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from _Segment(batch.slice(row, 1)).matches(phrases, slop)

    return index.mapInArrow(search_segments, _MATCH_SCHEMA)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build one segment. Postings are delta-encoded and byte-shuffled to improve compression."""
    words = _tokenize(batch["text"])
    keys = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
    deltas = np.diff(keys, prepend=0).astype("<u4")
    column_values = {
        "doc_ids": batch["doc_id"],
        "text_hashes": batch["text_hash"],
        "lengths": words.counts,
        "terms": words.vocabulary.cast(pa.string()),
        "counts": np.bincount(words.codes).astype(np.int32),
    }
    columns = {
        name: build_list_array([len(values)], values)
        for name, values in column_values.items()
    }
    postings = deltas.view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.record_batch({**columns, "postings": pa.array([postings], pa.binary())})


class _Segment:
    """A stored segment, decoded into sorted (term, position) keys."""

    def __init__(self, record: pa.RecordBatch):
        self.number = record["segment"][0].as_py()
        self.doc_ids = record["doc_ids"].flatten()
        self.bounds = counts_to_offsets(record["lengths"].flatten().to_numpy())
        self.terms = record["terms"].flatten().cast(pa.large_string())
        self.counts = record["counts"].flatten().to_numpy()
        self.firsts = counts_to_offsets(self.counts)
        byte_planes = np.frombuffer(record["postings"][0].as_py(), np.uint8).reshape(
            4, -1
        )
        positions = np.cumsum(
            np.frombuffer(byte_planes.T.tobytes(), "<u4"), dtype=np.uint32
        )
        keys = np.repeat(np.arange(len(self.counts)) << 32, self.counts) | positions
        self.keys = np.append(keys, np.iinfo(np.int64).max)

    def matches(self, phrases: PhraseWindows, slop: int) -> Iterator[pa.RecordBatch]:
        for window_items, terms, offsets in phrases.spelled_in(self.terms):
            for chunk in chunk_by_weight(
                self.counts[terms].min(axis=1), _CANDIDATE_BATCH_SIZE // (slop + 1)
            ):
                phrase_idx, starts = self._intersect(terms[chunk], offsets[chunk], slop)
                ends = self._ends(terms[chunk], offsets[chunk], phrase_idx, starts)
                text_ends = self.bounds[np.searchsorted(self.bounds, starts, "right")]
                is_match = ends <= np.minimum(
                    text_ends, starts + offsets[chunk][phrase_idx, -1] + 1 + slop
                )
                items = window_items[chunk][phrase_idx[is_match]]
                if len(items):
                    yield self._report(
                        phrases.item_ids, items, starts[is_match], ends[is_match]
                    )

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a past-end sentinel."""
        next_keys = self.keys[np.searchsorted(self.keys, (terms << 32) + positions)]
        return np.minimum(next_keys - (terms << 32), _LOW_32_BITS_MASK)

    def _intersect(self, terms: np.ndarray, offsets: np.ndarray, slop: int):
        """Intersect the posting lists, rarest term first, to find candidate start positions."""
        frequency_order = np.argsort(self.counts[terms], axis=1)
        sorted_terms, sorted_offsets = (
            np.take_along_axis(array, frequency_order, 1).T
            for array in (terms, offsets)
        )
        counts = self.counts[sorted_terms[0]]
        phrase_idx = np.repeat(np.arange(len(terms)), counts)
        max_starts = (
            self.keys[expand_ranges(self.firsts[sorted_terms[0]], counts)]
            & _LOW_32_BITS_MASK
        ) - sorted_offsets[0][phrase_idx]
        starts = max_starts[:, None] - np.arange(slop + 1)
        candidates = distinct((phrase_idx[:, None] << 32 | starts)[starts >= 0])
        phrase_idx = candidates >> 32
        starts = candidates & _LOW_32_BITS_MASK
        for term, offset in zip(sorted_terms[1:], sorted_offsets[1:]):
            expected = starts + offset[phrase_idx]
            within_slop = self._next(term[phrase_idx], expected) <= expected + slop
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]
        first_term_matches = self._next(terms[phrase_idx, 0], starts) == starts
        return phrase_idx[first_term_matches], starts[first_term_matches]

    def _ends(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        phrase_idx: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return each phrase's exclusive end position, greedily matching its terms in order."""
        positions = starts
        for term, step in zip(terms.T[1:], np.diff(offsets).T):
            positions = self._next(term[phrase_idx], positions + step[phrase_idx])
        return positions + 1

    def _report(
        self,
        item_ids: pa.Array,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.RecordBatch:
        order = np.lexsort((starts, items))
        start_keys = (items << 32 | starts)[order]
        max_end_keys = np.maximum.accumulate((items << 32 | ends)[order])
        is_new_interval = np.append(True, start_keys[1:] >= max_end_keys[:-1])
        items = start_keys[is_new_interval] >> 32
        starts = start_keys[is_new_interval] & _LOW_32_BITS_MASK
        ends = max_end_keys[np.append(is_new_interval[1:], True)] & _LOW_32_BITS_MASK
        rows = np.searchsorted(self.bounds, starts, "right") - 1
        return pa.record_batch(
            {
                "segment": np.full(len(rows), self.number),
                "row": rows,
                "doc_id": self.doc_ids.take(rows),
                "item_id": item_ids.take(items),
                "start": starts - self.bounds[rows],
                "end": ends - self.bounds[rows],
            }
        )
