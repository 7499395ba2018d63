from __future__ import annotations

import re
from collections import Counter
from math import floor, log
from random import Random
from unittest import mock

import numpy as np
import pytest

from ledgersift.llm import ranking
from ledgersift.llm.queries import ranked_search
from ledgersift.llm.ranking import RankingConfig, Bm25Scorer, rank_documents
from ledgersift.llm.term_index import Segment, IndexStats, build_term_index
from ledgersift.operators.rows import create_literal_df
from ledgersift.sqltext import load_sql
from tests.comparison import assert_same_table, run_sql
from tests.llm.support import documents, generate_text, with_clashing_columns

ITEMS_SCHEMA = "item_id string, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_ranking(corpus: list[tuple], items: list[tuple], top_k: int) -> Counter:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in corpus if terms(text)
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    n_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)

    def score(query_terms: set, tf: Counter) -> int:
        length_norm = 50 + 50 * tf.total() * n_docs // total_length
        idf = {
            t: floor(1000 * log((2 * n_docs + 2) / (2 * doc_freqs[t] + 1)))
            for t in query_terms
        }
        return sum(
            w * (10**9 * tf[t] // (1000 * tf[t] + 20 * length_norm))
            for t, w in idf.items()
        )

    ranked = Counter()
    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for query_id, text in items
            if query_id == item_id
            for term in terms(text)
        }
        scored = [
            (doc_id, value)
            for doc_id, tf in term_freqs
            if (value := score(query_terms, tf))
        ]
        scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0]))
        ranked.update(
            (item_id, rank, *pair) for rank, pair in enumerate(scored[:top_k], start=1)
        )
    return ranked


def generate_skewed_texts(count: int, max_words: int, seed: int) -> list[str]:
    """Generate texts with Zipf-distributed words, so a few are very common and most are rare."""
    rng = Random(seed)
    vocabulary = generate_text(1, 400).split()
    weights = [1 / rank for rank in range(1, 401)]
    sizes = (rng.randint(1, max_words) for _ in range(count))
    return [" ".join(rng.choices(vocabulary, weights, k=size)) for size in sizes]


@pytest.mark.parametrize(
    ("rule", "segment_bytes"),
    [
        (RankingConfig(top=5), 1 << 20),
        (RankingConfig(top=7, block_terms=150, fan_in=3), 2_000),
    ],
)
def test_ranking_matches_brute_force_scoring(spark, rule, segment_bytes):
    duplicate_text = "Same, same É é 7"
    corpus = list(enumerate(generate_skewed_texts(400, 60, seed=2)))
    corpus += [
        (doc_id, duplicate_text)
        for doc_id in (None, 900, 900, -4, *range(990, 960, -1))
    ]
    corpus += [
        (500, None),
        (501, ""),
        (502, "?!"),
        (503, generate_text(9, 60_000)),
        (None, "lonely"),
    ]
    items = [
        (f"q{n}", text) for n, text in enumerate(generate_skewed_texts(25, 20, seed=3))
    ]
    items += [
        ("tie", "SAME É"),
        ("two", "lonely"),
        ("two", "lonely 7"),
        (None, generate_text(9, 3)),
    ]
    items += [
        ("null", None),
        ("empty", ""),
        ("unknown", "xyzzy"),
        ("long", generate_text(9, 300)),
    ]
    corpus_df = with_clashing_columns(documents(spark, corpus))
    index = build_term_index(corpus_df, segment_bytes=segment_bytes)
    ranked_df = rank_documents(
        index,
        with_clashing_columns(create_literal_df(spark, items, ITEMS_SCHEMA)),
        rule,
    )
    assert Counter(map(tuple, ranked_df.collect())) == brute_force_ranking(
        corpus, items, rule.top
    )


def test_common_terms_create_no_accumulators(spark):
    texts = [
        f"the of {'rare ' * (n % 100 == 0)}{'half ' * (n % 2 == 0)}"
        for n in range(2000)
    ]
    index = build_term_index(documents(spark, enumerate(texts), partitions=1))
    segment = Segment(index.toArrow().to_batches()[0])
    scorer = Bm25Scorer(segment, IndexStats.of(index), RankingConfig(top=10))
    query_term_ids = np.array(
        [segment.terms.to_pylist().index(term) for term in ("rare", "half", "the")]
    )
    with mock.patch.object(ranking, "distinct", wraps=ranking.distinct) as distinct_spy:
        rows, scores = scorer.accumulate(
            query_term_ids, np.array([4000, 700, 1]), np.zeros(10, int)
        )
    assert distinct_spy.call_count == 1 and rows.tolist() == list(range(0, 2000, 100))
    assert set(scores) == {4701 * (10**9 // (1000 + 20 * (50 + 50 * 4 * 2000 // 5020)))}


def test_term_present_in_every_document_returns_no_results(spark):
    index = build_term_index(documents(spark, [(n, "everywhere") for n in range(600)]))
    assert (
        rank_documents(
            index, create_literal_df(spark, [("q", "everywhere")], ITEMS_SCHEMA)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("corpus", "items"),
    [([], [("q", "a")]), ([(1, "a"), (2, "b")], []), ([(1, None)], [("q", "a")])],
)
def test_empty_inputs_return_no_rows(spark, corpus, items):
    index = build_term_index(documents(spark, corpus))
    assert (
        rank_documents(index, create_literal_df(spark, items, ITEMS_SCHEMA)).count()
        == 0
    )


def test_sample_corpus_ranking_matches_reference_sql(spark, sample_dir):
    expected = run_sql(load_sql("ranked_search"), sample_dir)
    assert expected.num_rows > 1000
    assert_same_table(ranked_search(spark, sample_dir), expected)
