"""Batch BM25 ranking of a corpus, using term-at-a-time evaluation with accumulator pruning.

Query terms are processed from rarest to most frequent (Moffat and Zobel 1996; Turtle and Flood
1995). New accumulators are created only while the remaining terms could raise an unseen document to
the k-th best partial score. After that, the long posting lists are only probed for the remaining
candidates, whose scores stay exact. The result is identical to exhaustive scoring.

Weights and lengths use corpus-wide statistics and scores are integers, so the ranking does not
depend on how the index is segmented.

A null or empty text has no terms, and long texts are not truncated. Each document row is ranked
independently, including duplicates. Ties are broken by ascending id, nulls last. Query rows with
the same id, including null, are merged into one query with all their terms. If either table is
empty, so is the result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ledgersift.llm.frames import valid_utf8_text
from ledgersift.llm.term_index import (
    Segment,
    IndexStats,
    document_frequencies,
    extract_distinct_terms,
)
from ledgersift.llm.words import distinct, counts_to_offsets
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.rows import top_n_per_key, union_all
from ledgersift.runtime import materialize, materialize_with_metric


@dataclass(frozen=True)
class RankingConfig:
    """BM25 settings: return the ``top`` documents per query, with k1 in tenths and b in percent.

    Queries are sent to the executors in blocks of about ``block_terms`` terms. One task merges a
    query's results from about ``fan_in`` segments; more segments require a multi-level merge.
    """

    top: int = 50
    k1_tenths: int = 20
    b_percent: int = 50
    block_terms: int = 500_000
    fan_in: int = 2_000

    def __post_init__(self) -> None:
        if (
            self.top < 1
            or self.fan_in < 2
            or self.k1_tenths < 0
            or not 0 <= self.b_percent <= 100
        ):
            raise ValueError(
                "top must be 1 or more, fan_in 2 or more, k1 not negative, b 0 to 100"
            )


def rank_documents(
    index: DataFrame, items: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` of the top documents per query ``item_id, text``.

    ``index`` comes from ``build_term_index``. Only documents that score above 0 are ranked.
    """
    stats = IndexStats.of(index)
    queries, n_terms = materialize_with_metric(
        _compute_query_weights(index, items, stats), F.sum(size("terms"))
    )
    n_blocks = (n_terms or 0) // config.block_terms + 1
    block_col = pmod(xxhash64("item_id"), lit(n_blocks))
    ranked_blocks = []
    for block_id in range(n_blocks):
        hits = _search_segments(
            index, queries.filter(block_col == block_id), stats, config
        )
        ranked_blocks.append(materialize(_merged(hits, stats.segments, config)))
    return union_all(ranked_blocks)


class Bm25Scorer:
    """Scores the documents of one segment. Each posting contributes term weight times impact."""

    def __init__(self, segment: Segment, stats: IndexStats, config: RankingConfig):
        # Use Python ints: the intermediate product can overflow int64 for long texts in huge corpora.
        scaled_lengths = (
            segment.lengths.astype(object) * config.b_percent * stats.documents
        )
        length_norms = (
            100
            - config.b_percent
            + (scaled_lengths // max(stats.terms, 1)).astype(np.int64)
        )
        term_freqs = segment.frequencies
        damping = config.k1_tenths * length_norms[segment.rows]
        self._segment, self._top = segment, config.top
        self._impacts = 1_000_000_000 * term_freqs // (1000 * term_freqs + damping)
        self._peaks = np.maximum.reduceat(self._impacts, segment.firsts[:-1])

    def accumulate(
        self, terms: np.ndarray, weights: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpruned rows and their exact scores. ``terms`` must be ordered rarest first.

        ``top_scores`` holds the best scores from other segments, zero-padded to length ``top``. A
        document that can at best tie is kept, since it may win the tie-break on id.
        """
        upper_bounds = np.cumsum((weights * self._peaks[terms])[::-1])[::-1]
        rows = np.empty(0, np.uint32)
        scores = np.empty(0, np.int64)
        for term, weight, upper_bound in zip(
            terms.tolist(), weights.tolist(), upper_bounds.tolist()
        ):
            postings = slice(*self._segment.firsts[term : term + 2])
            posting_rows = self._segment.rows[postings]
            threshold = self.best(top_scores, scores)[0]
            if upper_bound >= threshold:
                prev_rows = rows
                prev_scores = scores
                rows = distinct(np.concatenate([rows, posting_rows]))
                scores = np.zeros(len(rows), np.int64)
                scores[rows.searchsorted(prev_rows)] = prev_scores
            else:
                is_candidate = scores + upper_bound >= threshold
                rows = rows[is_candidate]
                scores = scores[is_candidate]
            positions = np.minimum(
                posting_rows.searchsorted(rows), len(posting_rows) - 1
            )
            scores += (
                weight
                * self._impacts[postings][positions]
                * (posting_rows[positions] == rows)
            )
        return rows, scores

    def best(self, top_scores: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the ``top`` highest scores across both arrays, with the minimum first."""
        return np.partition(np.concatenate([top_scores, scores]), -self._top)[
            -self._top :
        ]


def _compute_query_weights(
    index: DataFrame, items: DataFrame, stats: IndexStats
) -> DataFrame:
    """Return each query's ``terms`` with a positive IDF, rarest first, and their ``weights``."""
    terms = items.select(
        "item_id", explode(extract_distinct_terms(valid_utf8_text())).alias("term")
    )
    terms = materialize(terms.distinct())
    idf_ratio = lit(2.0 * stats.documents + 2) / (2 * col("holders") + 1)
    weights = document_frequencies(index, terms).withColumn(
        "weight", floor(1000 * ln(idf_ratio))
    )
    entries = sort_array(collect_list(struct("holders", "term", "weight")))
    return (
        lookup_join(terms, weights.filter("weight > 0"), "term", "inner")
        .groupBy("item_id")
        .agg(entries["term"].alias("terms"), entries["weight"].alias("weights"))
    )


def _search_segments(
    index: DataFrame, queries: DataFrame, stats: IndexStats, config: RankingConfig
) -> DataFrame:
    """Return each segment's top hits per query. A task reuses its top scores across segments."""
    item_ids, term_lists, weight_lists = (
        column.combine_chunks() for column in queries.toArrow()
    )
    query_terms = term_lists.flatten()
    weights = weight_lists.flatten().to_numpy()
    offsets = counts_to_offsets(term_lists.value_lengths().to_numpy())

    def search_segment(segment: Segment, top_scores: np.ndarray) -> pa.RecordBatch:
        scorer = Bm25Scorer(segment, stats, config)
        hits = []
        term_ids = pc.index_in(query_terms, segment.terms).fill_null(-1).to_numpy()
        for query_idx, (start, end) in enumerate(zip(offsets, offsets[1:])):
            matched = start + np.flatnonzero(term_ids[start:end] >= 0)
            rows, scores = scorer.accumulate(
                term_ids[matched], weights[matched], top_scores[query_idx]
            )
            top_scores[query_idx] = scorer.best(top_scores[query_idx], scores)
            top_indices = np.argsort(-scores, kind="stable")[: config.top]
            top_indices = top_indices[
                scores[top_indices] >= max(top_scores[query_idx, 0], 1)
            ]
            hits.append(
                (
                    np.full(len(top_indices), query_idx),
                    rows[top_indices],
                    scores[top_indices],
                )
            )
        query_indices, rows, scores = map(np.concatenate, zip(*hits))
        return pa.record_batch(
            {
                "item_id": item_ids.take(query_indices),
                "doc_id": segment.doc_ids.take(rows),
                "score": scores,
                "segment": np.full(len(rows), segment.number),
            }
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.zeros((len(item_ids), config.top), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                yield search_segment(Segment(batch.slice(row, 1)), top_scores)

    schema = f"item_id {dict(queries.dtypes)['item_id']}, doc_id long, score long, segment long"
    return index.filter(lit(len(item_ids) > 0)).mapInArrow(search_partition, schema)


def _merged(found: DataFrame, n_segments: int, config: RankingConfig) -> DataFrame:
    """Merge per-segment hits with a tree reduction, so no task sorts all hits of one query."""
    order = [desc("score"), asc_nulls_last("doc_id")]
    found = found.withColumn("lane", xxhash64("segment"))
    n_buckets = n_segments
    while (n_buckets := -(-n_buckets // config.fan_in)) > 1:
        found = found.withColumn("lane", pmod("lane", lit(n_buckets)))
        found = top_n_per_key(found, ["item_id", "lane"], order, config.top, "rank")
    ranked = top_n_per_key(found, ["item_id"], order, config.top, "rank")
    return ranked.select("item_id", "rank", "doc_id", "score")
