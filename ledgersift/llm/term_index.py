"""An inverted index that maps each term to the documents containing it and its frequency in each.

The index is partitioned by document. Each row is a *segment* with the term dictionary and posting
lists for a few megabytes of whole texts, so building it needs no shuffle and frequent terms cause
no skew. Terms are runs of digits, letters and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    inline,
    lit,
    regexp_extract_all,
    translate,
)

from ledgersift.llm.frames import valid_utf8_text
from ledgersift.llm.shards import write_segments
from ledgersift.llm.words import (
    ALPHANUMERIC,
    build_list_array,
    counts_to_offsets,
    pack_uint32,
    run_start_mask,
    split_words,
    chunk_texts,
    unpack_uint32,
)
from ledgersift.operators.joins import semi_join

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<string>, holders array<int>,"
    " gaps binary, frequencies binary"
)


def build_term_index(
    documents: DataFrame, path: str | None = None, segment_bytes: int = 8 << 20
) -> DataFrame:
    """Index all terms in the ``text`` column, write the segments to a new ``path`` and return them.

    Without a path, segments are written to scratch space. A stored index can be read back as plain
    Parquet. A text longer than ``segment_bytes`` gets its own segment.
    """

    def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], segment_bytes):
                yield _build_inverted_segment(batch[chunk].sort_by("doc_id"))

    texts = documents.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    return write_segments(texts.mapInArrow(index_texts, _SEGMENT_SCHEMA), path)


def extract_distinct_terms(text: Column) -> Column:
    """Return the distinct terms of a text, using the same tokenization as the index."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return array_distinct(regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0))


@dataclass(frozen=True)
class IndexStats:
    """Counts of an index's segments, documents with at least one term, and term occurrences."""

    segments: int
    documents: int
    terms: int

    @classmethod
    def of(cls, index: DataFrame) -> IndexStats:
        totals = index.selectExpr(
            "count(*)",
            "sum(size(filter(lengths, n -> n > 0)))",
            "sum(aggregate(lengths, 0L, (total, n) -> total + n))",
        )
        return cls(*(total or 0 for total in totals.first()))


def document_frequencies(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return the document frequency (``holders``) of each query ``term`` found in the index."""
    entries = index.select(inline(arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    matched = semi_join(entries, query_terms, "term")
    return matched.groupBy("term").agg(F.sum("holders").alias("holders"))


class Segment:
    """A decoded index segment. Documents are sorted by ID, nulls last.

    The postings for term ``t`` are the slice ``firsts[t]:firsts[t + 1]`` of ``rows`` and
    ``frequencies``, sorted by row.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.number = batch["segment"][0].as_py()
        self.doc_ids = batch["doc_ids"].flatten()
        self.terms = batch["terms"].flatten()
        self.lengths = batch["lengths"].flatten().to_numpy()
        self.firsts = counts_to_offsets(batch["holders"].flatten().to_numpy())
        self.rows = np.cumsum(unpack_uint32(batch["gaps"]), dtype=np.uint32)
        self.frequencies = unpack_uint32(batch["frequencies"]).astype(np.int64)


def _build_inverted_segment(texts: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(texts["text"]), ALPHANUMERIC)
    occurrences = np.sort(words.codes.astype(np.int64) << 32 | words.rows)
    run_starts = np.flatnonzero(run_start_mask(occurrences))
    postings = occurrences[run_starts]
    list_columns = {
        "doc_ids": texts["doc_id"],
        "lengths": words.counts,
        "terms": words.vocabulary.cast(pa.string()),
        "holders": np.bincount(postings >> 32).astype(np.int32),
    }
    return pa.record_batch(
        {
            **{
                name: build_list_array([len(values)], values)
                for name, values in list_columns.items()
            },
            "gaps": pack_uint32(np.diff(postings, prepend=0)),
            "frequencies": pack_uint32(np.diff(run_starts, append=len(occurrences))),
        }
    )
