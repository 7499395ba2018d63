from __future__ import annotations

import re
from collections import Counter
from random import Random
from unittest import mock

import pytest

from ledgersift.llm.decontamination import (
    ContaminationRule,
    find_benchmark_matches,
    compute_contamination,
    drop_contaminated,
)
from ledgersift.llm.phrase_index import build_index, search
from ledgersift.operators.rows import create_literal_df
from tests.llm.support import documents, generate_text, with_clashing_columns

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(
    text: str | None, items: list[tuple], rule: ContaminationRule
) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, phrase in (
        (item_id, tokenize_words(phrase)) for item_id, phrase in items
    ):
        for offset in range(max(len(phrase) - rule.window + 1, bool(phrase))):
            window = phrase[offset : offset + rule.window]
            for start in (i for i, word in enumerate(words) if word == window[0]):
                candidates = iter(
                    enumerate(words[start : start + len(window) + rule.slop], start)
                )
                positions = [
                    next((i for i, word in candidates if word == term), None)
                    for term in window
                ]
                if None not in positions:
                    matched_positions.update(range(start, positions[-1] + 1))
                    matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(matched_positions),
        item_ids,
        0 < len(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_indexed_contamination_matches_brute_force_scan(spark, slop):
    rng = Random(6)
    vocabulary = ["a", "A", "b", "c", "d", "7", "é", "É", "rare"]

    def generate_random_text(max_words: int) -> str:
        words = rng.choices(vocabulary, range(9, 0, -1), k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words).rstrip()

    texts = [generate_random_text(40) for _ in range(200)] + [
        None,
        "",
        "?!",
        "a " * 3000,
        generate_random_text(5000),
    ]
    items = [
        (rng.choice([None, *range(12)]), generate_random_text(9)) for _ in range(25)
    ]
    items = [item for item in items if len(tokenize_words(item[1])) != 1] + [
        (1, None),
        (2, "rare"),
    ] * 2
    rule = ContaminationRule(window=5, slop=slop, block_bytes=150)
    corpus = with_clashing_columns(documents(spark, enumerate(texts)))
    index = build_index(corpus, segment_bytes=2000)
    actual = compute_contamination(
        index, create_literal_df(spark, items, ITEMS_SCHEMA), rule
    ).collect()
    assert [row[1:] for row in sorted(actual)] == [
        reference_contamination(text, items, rule) for text in texts
    ]


def test_large_benchmark_uses_one_scan_and_matches_across_chunk_boundaries(spark):
    words = [f"word{i}" for i in range(600_000)]
    items = [
        (0, " ".join(words[:300_000])),
        (1, " ".join(words[300_000:])),
        (2, "two words"),
    ]
    starts = [*range(65_520, 65_540), 299_987, 299_988, 300_000, 599_987]
    rows = [(start, " ".join(words[start : start + 13])) for start in starts] + [
        (0, "Two words")
    ]
    index = build_index(documents(spark, rows))
    with mock.patch(
        "ledgersift.llm.decontamination.search", wraps=search
    ) as search_spy:
        matches = find_benchmark_matches(
            index, spark.createDataFrame(items, ITEMS_SCHEMA)
        ).collect()
    expected = [
        (start, str(start // 300_000), 0, 13) for start in starts if start != 299_988
    ]
    assert sorted(match[2:] for match in matches) == [(0, "2", 0, 2), *expected]
    assert search_spy.call_count == 1


def test_saved_index_reports_positions_and_does_not_match_across_documents(
    spark, tmp_path
):
    rows = [(1, "one two"), (2, "three"), (3, "Zero, ONE two: three!"), (4, None)]
    build_index(
        documents(spark, rows, 1).sort("doc_id"), path := str(tmp_path / "index")
    )
    items = create_literal_df(spark, [(8, "one two three")], ITEMS_SCHEMA)
    (match,) = find_benchmark_matches(spark.read.parquet(path), items).collect()
    assert match[2:] == (3, "8", 1, 4)


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    item = generate_text(1, 30)
    excerpt = generate_text(1, 13)
    rows = [
        (1, f"{excerpt} {generate_text(2, 247)}"),
        (2, f"{excerpt} {generate_text(3, 248)}"),
        (3, generate_text(1, 12)),
    ]
    rows += [(None, item), (4, item), (4, item), (5, None), (5, None)]
    corpus = with_clashing_columns(documents(spark, rows))
    clean_df = drop_contaminated(
        corpus, create_literal_df(spark, [(0, item)], ITEMS_SCHEMA)
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 5, 5]
    assert clean_df.columns == corpus.columns


def test_keeps_clean_row_that_shares_id_with_contaminated_row(spark):
    item = generate_text(1, 30)
    clean_text = generate_text(2, 30)
    rows = [
        (1, item),
        (1, clean_text),
        (1, None),
        (None, item),
        (None, clean_text),
        (None, clean_text),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), create_literal_df(spark, [(0, item)], ITEMS_SCHEMA)
    )
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        r for r in rows if r[1] != item
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    items = create_literal_df(spark, [(0, "a b")], ITEMS_SCHEMA)
    assert drop_contaminated(documents(spark, []), items).count() == 0
    assert (
        drop_contaminated(documents(spark, [(1, ""), (2, "a")]), items.limit(0)).count()
        == 2
    )
