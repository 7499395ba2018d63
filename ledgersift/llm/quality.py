"""Quality filtering by fixed base rules and a decision list learned from labelled documents.

Evaluation is a single pass of built-in expressions with no shuffle. Each row is evaluated
independently on its full text, so duplicate rows and null ids need no special handling. A null or
empty text has no words and fails the base rules; long texts are not truncated. If several rules
match, the first is reported. An empty table yields no rules and no rows, and extra input columns
never cause name collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgersift.llm.decision_lists import Rule, first_matching_rule, learn_rules
from ledgersift.llm.frames import (
    WORD_PATTERN,
    labelled_sample,
    evaluate_once,
    text_or_empty,
    row_as_struct,
)


@dataclass(frozen=True)
class BaseRules:
    """Thresholds that reject documents with too few words or too much text in repeated trigrams."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    base: BaseRules = BaseRules(),
    max_examples: int = 20_000,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that reject documents similar to those whose ``labels.quality`` is 0.

    The rules are fitted on the statistics of at most ``max_examples`` labelled documents, excluding
    those that already fail the base rules. No rules are returned unless both classes are present.
    """
    sample = labelled_sample(documents, labels, "quality", max_examples)
    features = _feature_columns()
    stats_df = _compute_text_stats(sample, "doc_id", "label").filter(~base.failed())
    rows = sorted(
        stats_df.select(xxhash64("doc_id"), "label", *features.values()).collect()
    )
    matrix = np.array(rows, float).reshape(len(rows), len(features) + 2)
    return learn_rules(
        dict(zip(features, matrix.T[2:])), matrix[:, 1] == 0, min_precision
    )


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule], base: BaseRules = BaseRules()
) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``base_failed``, ``kept`` and violated ``rule``."""
    return _apply_rules(_compute_text_stats(documents, "doc_id"), rules, base)


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule], base: BaseRules = BaseRules()
) -> DataFrame:
    """Return the rows that pass all rules, with their columns unchanged."""
    stats_df = _compute_text_stats(documents, row_as_struct(documents).alias("row"))
    return _apply_rules(stats_df, rules, base).filter("kept").select("row.*")


def _apply_rules(
    stats_df: DataFrame, rules: Sequence[Rule], base: BaseRules
) -> DataFrame:
    violated_rule = when(~base.failed(), first_matching_rule(rules, _feature_columns()))
    return stats_df.withColumns(
        {
            "base_failed": base.failed(),
            "kept": ~base.failed() & violated_rule.isNull(),
            "rule": violated_rule,
        }
    )


def _feature_columns() -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": col("n_words"),
    }


def _compute_text_stats(
    documents: DataFrame, *passthrough_cols: str | Column
) -> DataFrame:
    """Compute text statistics in a generator expression, so later filters cannot recompute them."""
    text = text_or_empty()

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_digits": _count_characters(text, "[0-9]"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    stats = evaluate_once(
        all_words,
        lambda words: evaluate_once(
            lines_with_words, lambda lines: build_stats(words, lines)
        ),
    )
    return documents.select(*passthrough_cols, inline(array(stats)))


def _count_characters(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once, in O(n log n).

    Each trigram's hash and position are packed into a long, which is cheap to sort for candidate
    duplicates. Only the candidates are then sorted by their text, so hash collisions do not affect
    the result.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def decode_trigram(code: Column) -> Column:
        pos = code.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("at"))

    starts = sequence(lit(0), size(words) - 3)
    codes = transform(
        starts, lambda pos: shiftleft(F.hash(*trigram_at(pos)).cast("long"), 32) + pos
    )
    candidates = _filter_duplicate_keys(codes, lambda code: shiftright(code, 32))
    repeats = _filter_duplicate_keys(
        transform(candidates, decode_trigram), lambda trigram: trigram["words"]
    )
    covered_positions = transform(
        repeats["at"], lambda pos: array(pos, pos + 1, pos + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` is not unique. Sorting the items must order them by key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return evaluate_once(sort_array(items), filter_adjacent_duplicates)
