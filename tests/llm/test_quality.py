from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from math import log2
from random import Random

import numpy as np

from ledgersift.llm.decision_lists import first_matching_rule, learn_rules
from ledgersift.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from ledgersift.operators.rows import create_literal_df
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_executed_plan

LABELS_SCHEMA = "doc_id long, quality int"


def plain_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_reference(spark):
    rng = Random(2)
    alphabet = [*"ab#|é😀  \t\r\v", "\n", "\n", " ", " ", " ", " "]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 500))) for _ in range(150)]
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts += [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        half_repeated,
        generate_text(3, 60_000),
        "ha " * 60_000,
    ]
    quality_df = evaluate_quality(
        with_clashing_columns(documents(spark, enumerate(texts))), []
    )
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    actual = [
        row[1:] for row in sorted(quality_df.select("doc_id", *columns).collect())
    ]
    assert actual == list(map(plain_statistics, texts))


def test_learned_rules_filter_unlabelled_documents(spark):
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    rows = [(n, transforms[n % 5](generate_text(n, 60 + n % 41))) for n in range(300)]
    labels = [(n, int(n % 5 < 3)) for n in range(150)] + [
        (None, 0),
        (151, None),
        (0, 1),
        (999, 0),
    ]
    corpus = with_clashing_columns(
        documents(spark, [*rows, rows[0], (None, None), (400, "short")])
    )
    rules = learn_quality_rules(
        corpus, create_literal_df(spark, labels, LABELS_SCHEMA), max_examples=120
    )
    filtered_df = filter_by_quality(corpus, rules)
    assert (
        get_executed_plan(filtered_df).count("sort_array") == 2
    ), "the filter must not redo the statistics"
    clean_ids = [n for n in range(300) if n % 5 < 3]
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, *clean_ids]
    assert len(rules) == 2 and filtered_df.columns == corpus.columns
    assert_no_python_udfs(filtered_df)


def test_only_base_rules_apply_without_labels(spark):
    empty_df = documents(spark, [])
    assert (
        learn_quality_rules(empty_df, create_literal_df(spark, [], LABELS_SCHEMA)) == []
    )
    assert filter_by_quality(empty_df, []).count() == 0


def test_sequential_covering_learns_conjunctions_and_ignores_noise():
    rng = np.random.default_rng(3)

    def generate_dataset():
        examples = dict(zip("abcd", rng.random((4, 3000))))
        return examples, (examples["a"] > 0.7) & (examples["b"] < 0.4) | (
            examples["c"] > 0.9
        )

    examples, labels = generate_dataset()
    rules = learn_rules(examples, labels ^ (rng.random(3000) < 0.03))
    test_examples, test_labels = generate_dataset()
    assert (
        np.mean(
            np.any([rule.holds(test_examples) for rule in rules], axis=0) == test_labels
        )
        > 0.98
    )
    assert len(rules) <= 4
    assert learn_rules(examples, rng.random(3000) < 0.1) == []


def reference_sequential_covering(rows: list[tuple]) -> list[list[tuple]]:
    """Run sequential covering on ``(a, b, c, label)`` rows with an exhaustive threshold search."""

    def filter_covered(rule: list[tuple], subset: list[tuple]) -> list[tuple]:
        return [
            row
            for row in subset
            if all((row[i] > threshold) == above for i, above, threshold in rule)
        ]

    def count_positives(subset: list[tuple]) -> int:
        return sum(row[-1] for row in subset)

    def compute_foil_gain(after: list[tuple], before: list[tuple]) -> float:
        return count_positives(after) * log2(
            max(count_positives(after), 1)
            / len(after)
            * len(before)
            / count_positives(before)
        )

    rules = []
    while True:
        prune_set = [r for r in rows if r[-1]][2::3] + [r for r in rows if not r[-1]][
            2::3
        ]
        rule, grow_set = [], [row for row in rows if row not in prune_set]
        while 0 < count_positives(grow_set) < len(grow_set):
            intervals = [
                (n, bounds)
                for n in range(3)
                for bounds in pairwise(sorted(r[n] for r in grow_set))
            ]
            splits = [
                (i, above, sum(bounds) / 2)
                for i, bounds in intervals
                for above in (False, True)
            ]
            rule.append(
                max(
                    splits,
                    key=lambda split: compute_foil_gain(
                        filter_covered([split], grow_set), grow_set
                    ),
                )
            )
            grow_set = filter_covered(rule, grow_set)
        covered_by_prefix = [
            filter_covered(rule[:length], prune_set)
            for length in range(1, len(rule) + 1)
        ]
        precisions = [
            (count_positives(subset) + 1) / (len(subset) + 2)
            for subset in covered_by_prefix
        ]
        rule = rule and rule[: precisions.index(max(precisions)) + 1]
        covered_rows, covered_prune_rows = filter_covered(rule, rows), filter_covered(
            rule, prune_set
        )
        if (
            not rule
            or count_positives(covered_rows) < 3
            or any(
                count_positives(c) < 0.8 * len(c)
                for c in (covered_rows, covered_prune_rows)
            )
        ):
            return rules
        rules.append(rule)
        rows = [row for row in rows if row not in covered_rows]


def test_learned_rules_and_case_expression_match_reference(spark):
    a, b, c = features = np.random.default_rng(0).random((3, 240))
    labels = (a > 0.6) & (b < 0.5) | (c > 0.85)
    rows = list(zip(*features.tolist(), labels.tolist()))
    rules = learn_rules(dict(zip("abc", features)), labels)
    rule_tuples = [
        [("abc".index(t.feature), t.above, t.value) for t in r.thresholds]
        for r in rules
    ]
    assert rule_tuples == reference_sequential_covering(rows) and len(rules) == 2

    df = create_literal_df(spark, rows, "a double, b double, c double, wanted boolean")
    for row in df.withColumn("rule", first_matching_rule(rules, df)).collect():
        assert row.rule == next((str(rule) for rule in rules if rule.holds(row)), None)
