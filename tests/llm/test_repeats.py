from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby
from random import Random
from unittest import mock

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import suffix_index
from ledgersift.llm.queries import repeated_passages
from ledgersift.llm.repeats import remove_repeats, remove_indexed_repeats
from ledgersift.llm.stretches import merge_spans, find_repeated_spans
from ledgersift.llm.suffix_index import SuffixIndex, merge_scan
from ledgersift.llm.suffixes import (
    MatchRule,
    select_minimizers,
    select_passage_minimizers,
    find_passage_bounds,
)
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import get_executed_plan

SHORT_MATCH_RULE = MatchRule(length=24, prefix=8, words=5)
TEXT_FRAGMENTS = ["a", "b", "abcdefghijk", "lmnopqrstuvwxyz"]


def brute_force_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every byte window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[pos : pos + length] for t in encoded for pos in range(len(t) - length + 1)
    )
    results = []
    for text in encoded:
        keep_mask = [True] * len(text)
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                keep_mask[pos : pos + length] = [False] * length
        groups = groupby(range(len(text)), keep_mask.__getitem__)
        runs = [list(run) for is_kept, run in groups if not is_kept]
        results.append(
            ([(run[0], run[-1] + 1) for run in runs], bytes(compress(text, keep_mask)))
        )
    return results


def brute_force_shared_runs(
    texts: list[str | None], size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's spans covered by word n-grams that also occur in another text."""

    def get_ngrams(words: list[re.Match]) -> list[bytes]:
        return [
            first.string[first.start() : last.end()]
            for first, last in zip(words, words[size - 1 :])
        ]

    tokenized = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    doc_freq = Counter(ngram for words in tokenized for ngram in set(get_ngrams(words)))
    results = []
    for words in tokenized:
        shared_mask = [False] * len(words)
        for pos, ngram in enumerate(get_ngrams(words)):
            if doc_freq[ngram] > 1:
                shared_mask[pos : pos + size] = [True] * size
        runs = (
            list(run)
            for is_shared, run in groupby(range(len(words)), shared_mask.__getitem__)
            if is_shared
        )
        results.append([(words[run[0]].start(), words[run[-1]].end()) for run in runs])
    return results


def expected_outcome(texts: list[str | None]) -> list[tuple]:
    shared_spans = brute_force_shared_runs(texts, SHORT_MATCH_RULE.words)
    return [
        (*cleaned, spans)
        for cleaned, spans in zip(
            brute_force_remove_repeats(texts, SHORT_MATCH_RULE.length), shared_spans
        )
    ]


def outcome(cleaned_df) -> list[tuple]:
    return [
        (row.spans, bytes(row.kept), row.passages)
        for row in sorted(cleaned_df.collect())
    ]


def generate_short_word_texts(count: int) -> list[str]:
    """Generate texts whose shared passages are shorter than the byte window."""
    rng = Random(8)
    return [" ".join(rng.choices(["a", "b", "cd", "é\n"], k=12)) for _ in range(count)]


def generate_overlapping_texts(count: int) -> list[str]:
    """Generate texts from random slices of a few passages, so that match boundaries vary."""
    rng = Random(4)
    passages = [generate_text(1, 14), generate_text(2, 20), "ab" * 30, "x" * 40]

    def sample_fragment() -> str:
        passage = rng.choice(passages)
        fragment = passage[rng.randint(0, 25) :][: rng.randint(15, 70)]
        return fragment + generate_text(rng.random(), 1)

    return [
        "".join(sample_fragment() for _ in range(rng.randint(0, 4)))
        for _ in range(count)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12)))
def test_minimizer_contexts_cover_all_repeated_spans(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    contexts = [
        (
            text[pos : pos + 8],
            SHORT_MATCH_RULE.spare,
            text[first:pos],
            text[pos + 8 : last + 24],
            0,
            row,
            pos,
        )
        for row, text in enumerate(map(str.encode, texts))
        for pos, first, last in select_minimizers(text, SHORT_MATCH_RULE)
    ]
    expected = [
        (0, row, *span)
        for row, (spans, _) in enumerate(brute_force_remove_repeats(texts, 24))
        for span in spans
    ]
    assert list(merge_spans(find_repeated_spans(sorted(contexts), 24))) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*TEXT_FRAGMENTS, " ", " ", " a ", "\n"]), max_size=60))
def test_passage_minimizer_is_independent_of_surrounding_text(fragments):
    text = "".join(fragments).encode()
    starts, ends = find_passage_bounds(text, SHORT_MATCH_RULE)
    for start, end, pos in zip(
        starts, ends, select_passage_minimizers(text, starts, ends, SHORT_MATCH_RULE)
    ):
        passage = text[start:end]
        assert select_passage_minimizers(
            passage, *find_passage_bounds(passage, SHORT_MATCH_RULE), SHORT_MATCH_RULE
        ).tolist() == [pos - start]
        assert (
            len(passage.split()) == SHORT_MATCH_RULE.words
            and pos + SHORT_MATCH_RULE.prefix <= end
        )


def test_remove_repeats_matches_brute_force_on_skew_and_edge_cases(spark):
    long_text = generate_text(5, 14_000)
    texts = [
        *generate_overlapping_texts(250),
        None,
        "",
        "y" * 24,
        "z" * 25,
        long_text,
        long_text[59_000:60_500],
    ]
    texts += [
        *generate_short_word_texts(120),
        "only here it goes on " * 9,
        *["w" * 99 + " 1 2 3 4 5"] * 2,
    ]
    corpus = with_clashing_columns(documents(spark, enumerate(texts)))
    assert outcome(
        remove_repeats(corpus, SHORT_MATCH_RULE, batches=2, max_group=3)
    ) == expected_outcome(texts)


def test_remove_repeats_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, generate_text(1, 9)),
        (1, generate_text(1, 9)),
        (None, generate_text(2, 9)),
        (None, generate_text(3, 9)),
    ]
    cleaned = remove_repeats(
        documents(spark, rows), SHORT_MATCH_RULE, batches=1
    ).collect()
    assert sorted(row.kept.decode() for row in cleaned) == [
        "",
        "",
        *sorted(t for _, t in rows[2:]),
    ]


def test_empty_table_or_index_returns_no_rows(spark, tmp_path):
    assert remove_repeats(documents(spark, []), batches=1).count() == 0
    assert remove_indexed_repeats(SuffixIndex(spark, str(tmp_path))).count() == 0


def test_index_limits_block_bytes_and_scales_shard_count(spark, tmp_path):
    texts = [
        f"{generate_text(n, 400)} {generate_text(n % 7 + 99, 6)}" for n in range(40)
    ] + [generate_text(50, 5000)]
    index = SuffixIndex(
        spark,
        str(tmp_path),
        SHORT_MATCH_RULE,
        1,
        block_bytes=10_000,
        shard_suffixes=5_000,
    )
    rows, shard_counts = list(enumerate(texts)), []
    for batch in (rows[:5], rows[5:]):
        index.add(documents(spark, batch, 1))
        shard_counts.append(index.array_shards)
    assert shard_counts == [1, 4]
    blocks_df = (
        index.texts()
        .selectExpr("block", "length(text) AS bytes")
        .groupBy("block")
        .sum("bytes")
    )
    *other_sizes, largest_size = sorted(size for _, size in blocks_df.collect())
    assert max(other_sizes) <= 10_000 and largest_size == len(texts[-1].encode())
    assert outcome(remove_indexed_repeats(index)) == expected_outcome(texts)


def test_reopened_index_deduplicates_new_batches_against_merged_levels(spark, tmp_path):
    texts = [
        f"{generate_text(n, 60)} {overlap}"
        for n, overlap in enumerate(generate_overlapping_texts(100), start=10)
    ]
    texts = list(map(" ".join, zip(texts, generate_short_word_texts(100))))
    rows = list(enumerate(texts))
    level_counts = []
    plans = []

    def merge_scan_spy(*arrays):
        plans.append(get_executed_plan(merge_scan(*arrays)))
        return merge_scan(*arrays)

    for start in range(0, 100, 20):
        index = SuffixIndex(
            spark, str(tmp_path / "an index"), SHORT_MATCH_RULE, shards=8
        )
        with mock.patch.object(suffix_index, "merge_scan", merge_scan_spy):
            index.add(documents(spark, rows[start : start + 20], 1))
        level_counts.append(len(index.levels))
    assert level_counts == [1, 2, 2, 3, 2]
    assert (
        outcome(remove_indexed_repeats(index, since=4)) == expected_outcome(texts)[80:]
    )
    assert [plan.count("SortMergeJoin") for plan in plans] == [0, 1, 1, 2, 1]
    assert not re.search(r"Exchange|Sort \[", "".join(plans))
    assert "Exchange" not in get_executed_plan(index.texts().groupBy("block").count())
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_sample_corpus_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(cleaned),
            len(spans),
            sha256(cleaned).hexdigest(),
        )
        for text, (spans, cleaned) in zip(texts, brute_force_remove_repeats(texts, 400))
    ]
    actual = sorted(repeated_passages(spark, str(data_dir)).collect())
    assert [row[1:5] for row in actual] == expected
    shared_bytes = [
        sum(end - start for start, end in spans)
        for spans in brute_force_shared_runs(texts, 51)
    ]
    assert [row[5:] for row in actual] == [(size, size > 0) for size in shared_bytes]
