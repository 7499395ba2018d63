from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import expr

from ledgersift.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import settings

# Sources sort by code point as B, a, b, null, with weights 3, 1, 2, 3. The budget is 1.5 x 1000 words.
DOC_SIZES_BY_SOURCE = {"B": [60, 40], "a": [10] * 60, "b": [25] * 10, None: [50, 0]}
ROWS = [
    (doc_id, generate_text(doc_id, size), source)
    for doc_id, (source, size) in enumerate(
        (s, n) for s, sizes in DOC_SIZES_BY_SOURCE.items() for n in sizes
    )
]


def total_by_source(rows, column: str) -> dict:
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return dict(totals)


def test_sources_meet_exact_targets_regardless_of_partitioning(spark):
    plan = plan_mix(with_clashing_columns(documents(spark, [*ROWS, (900, None, "a")])))
    assert_no_python_udfs(plan)
    rows = plan.collect()
    targets = {"B": 200, "a": 700, "b": 500, None: 100}
    assert (
        {row.source: row.target for row in rows}
        == total_by_source(rows, "taken")
        == targets
    )
    assert Counter(row.taken for row in rows if row.source == "a") == {
        20: 10,
        10: 50,
        0: 1,
    }
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_rows = plan_mix(
            documents(spark, [(900, None, "a"), *reversed(ROWS)], 5)
        ).collect()
    assert sorted(repartitioned_rows) == sorted(rows)


def reference_targets(word_counts: dict) -> dict:
    """Compute exact word targets by capping over-allocated sources and redistributing the excess."""
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    capped: dict = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(word_counts.values()) - sum(
            capped.values()
        )
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := [
                source
                for source in uncapped
                if shares[source] > 2 * word_counts[source]
            ]
        ):
            return capped | shares
        capped |= {source: 2 * word_counts[source] for source in over_cap}


def test_plan_matches_word_by_word_reference(spark):
    rng = Random(4)
    sources = rng.choices([*"aBcé😀", "", None], [40, 1, 9, 3, 20, 2, 8], k=300)
    rows = [
        (n, generate_text(n, rng.randrange(40)), source)
        for n, source in enumerate(sources)
    ]
    corpus = documents(spark, rows)
    queues = {source: [] for source in sources}
    for row in corpus.orderBy(
        expr("shiftrightunsigned(xxhash64(0, doc_id), 2)")
    ).collect():
        queues[row.source] += [row.doc_id] * len(row.text.split())
    expected = Counter()
    word_counts = {name: len(queue) for name, queue in queues.items()}
    for source, target in reference_targets(word_counts).items():
        expected.update((queues[source] * 2)[: int(target)])
    assert (
        Counter({row.doc_id: row.taken for row in plan_mix(corpus).collect()})
        == expected
    )


def test_mixed_texts_match_word_budget_exactly(spark):
    config = MixConfig({"a": 1, None: 1}, scale=0.777, max_epochs=3)
    mixed_rows = mix_documents(
        with_clashing_columns(documents(spark, ROWS)), config
    ).collect()
    assert total_by_source(mixed_rows, "taken") == {"a": 627, None: 150}
    assert all(
        len(row.text.split()) == row.taken and row.key == "own" for row in mixed_rows
    )
    (truncated,) = [row for row in mixed_rows if row.text != ROWS[row.doc_id][1]]
    assert (truncated.epoch, truncated.text.split()) == (
        1,
        ROWS[truncated.doc_id][1].split()[:7],
    )


def test_rows_with_duplicate_ids_are_truncated_equally(spark):
    rows = [(None, generate_text(1, 10), "a")] * 3 + [
        (7, generate_text(2, 50_000), "b")
    ] * 2
    plan = plan_mix(documents(spark, rows), MixConfig({"a": 3, "b": 10_000}, scale=0.5))
    assert sorted(row.taken for row in plan.collect()) == [5, 5, 5, 25_000, 25_000]


def test_corpus_without_words_returns_empty_mix(spark):
    assert plan_mix(documents(spark, [])).count() == 0
    assert mix_documents(documents(spark, [(1, " "), (2, None)])).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig({"a": -1})
