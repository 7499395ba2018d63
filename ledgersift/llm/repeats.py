"""Exact substring deduplication: remove all bytes covered by a long, repeated substring.

The suffix index identifies suffixes that share a prefix. Their surrounding context is then fetched
from the stored texts and compared to find the exact extent of each match. All occurrences are
removed, including overlapping ones and those within one document; matches never cross documents.

The same index also reports passages of over 50 words that a document shares with another, which
are often too short in bytes to be removed.

Texts are treated as UTF-8 bytes, and null as empty. A very long text gets its own block and is not
truncated. Each row is a separate document regardless of its id, including null, so duplicate rows
match each other. No occurrence is retained, so no tie-breaking is needed. An empty table or index
yields no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from ledgersift.llm.passages import (
    iter_passage_runs,
    find_shared_spans_skewed,
    find_shared_spans,
)
from ledgersift.llm.stretches import (
    SPAN_SCHEMA,
    STRETCH_SCHEMA,
    merge_spans,
    find_repeated_spans,
    split,
)
from ledgersift.llm.suffix_index import SuffixIndex
from ledgersift.llm.suffixes import MatchRule, find_passage_bounds
from ledgersift.llm.tuples import (
    ddl_to_arrow_schema,
    tuples_to_batches,
    map_tuples,
    batches_to_tuples,
)
from ledgersift.operators.joins import lookup_join, semi_join
from ledgersift.operators.rows import union_all
from ledgersift.runtime import materialize, create_scratch_dir

MAX_GROUP_SIZE = 512

# Passage runs share a DataFrame and columns with the stretches. ``digests`` is set only for runs.
_CONTEXT_SCHEMA = f"{STRETCH_SCHEMA}, digests binary"
_CLEANED_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary,"
    " passages array<struct<start long, end long>>"
)


def remove_repeats(
    documents: DataFrame,
    rule: MatchRule = MatchRule(),
    batches: int = 4,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Load a table into a scratch index in ``batches`` and run :func:`remove_indexed_repeats`."""
    spark = documents.sparkSession
    index = SuffixIndex(spark, create_scratch_dir(spark, "suffix-index"), rule)
    batch_col = pmod(xxhash64("doc_id"), lit(batches))
    for batch_id in range(batches):
        index.add(documents.filter(batch_col == batch_id))
    return remove_indexed_repeats(index, max_group=max_group)


def remove_indexed_repeats(
    index: SuffixIndex, since: int = 0, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept, passages`` for batch ``since`` and later batches.

    Documents are matched against the whole index. ``spans`` are the maximal removed byte ranges and
    ``kept`` is the remaining bytes, which may not be valid UTF-8. ``passages`` are the byte ranges
    of the maximal word runs covered by passages that occur byte for byte in another document.
    ``max_group`` limits how many suffixes one task compares with each other and does not affect the
    result.
    """
    rule, matches = index.rule, index.matches(since)
    span_cols = "block", "row", "first", matches.last + rule.length
    confirmed_spans = matches.filter("prefix IS NULL").select(*span_cols)
    seeds = index.matches().filter("prefix IS NOT NULL")
    if since:
        seeds = semi_join(seeds, matches, "prefix")
    unskewed_df, skewed_df = (
        _apply_per_block(
            index.texts(),
            subset,
            partial(_extract_contexts, rule=rule),
            _CONTEXT_SCHEMA,
        )
        for subset in _split_by_key_frequency(seeds, "prefix", max_group)
    )
    spans = _find_repeats(unskewed_df, skewed_df, rule, max_group).union(
        confirmed_spans.selectExpr("*", "false")
    )
    return _apply_per_block(
        index.texts(since), spans, partial(_clean_block, rule=rule), _CLEANED_SCHEMA
    )


def _find_repeats(
    unskewed_df: DataFrame, skewed_df: DataFrame, rule: MatchRule, max_group: int
) -> DataFrame:
    """Find repeated spans by comparing seed contexts per ``core``, splitting skewed groups first.

    Within a skewed group, identical stretches are all marked as repeats and deduplicated. The
    distinct stretches are then split, which lengthens their cores and spreads them over more keys.
    After two splits a core covers a full match window.
    """
    unskewed_dfs = [unskewed_df]
    duplicate_dfs = []
    materialized_df = materialize(skewed_df)
    passage_runs = materialized_df.filter("digests IS NOT NULL").selectExpr(
        "*", "spare AS size", "start AS first"
    )
    skewed_df = materialized_df.filter("digests IS NULL").drop("digests")
    parts = isqrt(rule.spare) + 1
    for _ in range(2):
        duplicates_df, distinct_df = _deduplicate_stretches(skewed_df)
        split_df = map_tuples(
            distinct_df, partial(_split_stretches, parts=parts), STRETCH_SCHEMA
        )
        unskewed_df, skewed_df = _split_by_key_frequency(
            materialize(split_df), "core", max_group
        )
        unskewed_dfs.append(unskewed_df)
        duplicate_dfs.append(duplicates_df)

    sort_cols = "core", when(isnull("digests"), col("spare")), "block", "row"
    sorted_df = (
        union_all(unskewed_dfs).repartition("core").sortWithinPartitions(*sort_cols)
    )
    matched_spans = map_tuples(
        sorted_df,
        partial(_compare_contexts, rule=rule),
        f"{SPAN_SCHEMA}, in_words boolean",
    )
    span_exprs = (
        "start - length(before)",
        f"start + {rule.length} - spare + length(after)",
    )
    duplicate_spans = union_all([*duplicate_dfs, skewed_df]).selectExpr(
        "block", "row", *span_exprs, "false"
    )
    return matched_spans.union(duplicate_spans).union(
        find_shared_spans_skewed(passage_runs, rule.words).selectExpr("*", "true")
    )


def _compare_contexts(rows: Iterable[tuple], rule: MatchRule) -> Iterator[tuple]:
    for in_words, group in groupby(rows, lambda row: row[-1] is not None):
        if in_words:
            spans = find_shared_spans((row[:2] + row[4:] for row in group), rule.words)
        else:
            spans = find_repeated_spans((row[:-1] for row in group), rule.length)
        yield from ((*span, in_words) for span in spans)


def _split_by_key_frequency(
    rows: DataFrame, key: str, max_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key occurs at most ``max_count`` times and the rest."""
    hot_keys = materialize(
        rows.groupBy(key).count().filter(col("count") > max_count).select(key)
    )
    return lookup_join(rows, hot_keys, key, "left_anti"), lookup_join(
        rows, hot_keys, key, "left_semi"
    )


def _deduplicate_stretches(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all stretches that have a duplicate, and the stretches deduplicated by content."""
    content = concat(expr("binary(length(before) || ':')"), "core", "before", "after")
    hashed_df = stretches.withColumn("kind", unhex(sha2(content, 256)))
    _, duplicates_df = _split_by_key_frequency(hashed_df, "kind", 1)
    return duplicates_df.drop("kind"), hashed_df.dropDuplicates(["kind"]).drop("kind")


def _apply_per_block(
    texts: DataFrame, rows: DataFrame, func: Callable, ddl: str
) -> DataFrame:
    """Cogroup ``texts`` and ``rows`` by block and apply ``func(texts, rows)`` to each group."""
    schema = ddl_to_arrow_schema(ddl)

    def process_block(block: pa.Table, block_rows: pa.Table) -> pa.Table:
        results = func(block, batches_to_tuples(block_rows.to_batches()))
        return pa.Table.from_batches(tuples_to_batches(results, schema), schema)

    return (
        texts.groupBy("block")
        .cogroup(rows.groupBy("block"))
        .applyInArrow(process_block, ddl)
    )


def _extract_contexts(
    block: pa.Table, seeds: Iterable[tuple], rule: MatchRule
) -> Iterator[tuple]:
    # Deduplicate seeds: a suffix recorded by several batches must not match itself.
    seeds, texts = set(seeds), dict(
        zip(block["row"].to_pylist(), block["text"].to_pylist())
    )
    for prefix, block_id, row, position, first, last in seeds:
        if first <= last:
            text = texts[row]
            context = (
                text[first:position],
                text[position + rule.prefix : last + rule.length],
            )
            yield prefix, rule.spare, *context, block_id, row, position, None
    for prefix, size, *rest in iter_passage_runs(
        texts, {seed[1:4] for seed in seeds}, rule
    ):
        yield prefix, size, None, None, *rest


def _split_stretches(stretches: Iterable[tuple], parts: int) -> Iterator[tuple]:
    return (piece for stretch in stretches for piece in split(stretch, parts))


def _clean_block(
    block: pa.Table, spans: Iterable[tuple], rule: MatchRule
) -> Iterator[tuple]:
    grouped_spans = defaultdict(list)
    for block_id, row, start, end, in_words in spans:
        grouped_spans[row, in_words].append((block_id, row, start, end))
    for row, doc_id, text in zip(
        *(block[name].to_pylist() for name in ("row", "doc_id", "text"))
    ):
        removed_spans, passages = (
            [span[2:] for span in merge_spans(grouped_spans[row, kind])]
            for kind in (False, True)
        )
        offsets = [0, *(offset for span in removed_spans for offset in span), len(text)]
        cleaned_text = b"".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        if passages:
            starts, ends = find_passage_bounds(text, rule)
            passages = [
                (starts[start_word], ends[end_word - rule.words])
                for start_word, end_word in passages
            ]
        yield doc_id, len(text), removed_spans, cleaned_text, passages
