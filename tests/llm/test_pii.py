"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are synthetic."""

from __future__ import annotations

import cProfile
import pstats
import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgersift.llm.pii import detect_pii, fit_tagger, learn_tagger, redact, tag
from ledgersift.llm.pii_examples import generate_synthetic_examples
from ledgersift.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from ledgersift.llm.pii_tokens import extract_token_features
from ledgersift.llm.queries import personal_data
from ledgersift.llm.skip_chain import (
    GAP_KINDS,
    Edges,
    PropagationSchedule,
    scores_to_probabilities,
    build_edges,
    propagate_beliefs,
)
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.llm.written_texts import (
    EXACT_EXAMPLES,
    UNSEEN_EXAMPLES,
    VARIED_EXAMPLES,
    unmarked,
)


def reference_spans(text: str) -> list[tuple]:
    def reversed_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.sub("[^0-9]", "", match)][::-1]

    def is_luhn_valid(match: str) -> bool:
        weighted = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed_digits(match))
        )
        return (
            12 <= len(reversed_digits(match)) <= 19
            and sum(map(int, weighted)) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (r"[0-9]([ -]?[0-9])+", is_luhn_valid),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(reversed_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_sentences(seed: int) -> str:
    return " ".join(f"{generate_text(seed * 9 + n, 7).capitalize()}." for n in range(6))


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger(
        generate_synthetic_examples(
            [generate_sentences(seed) for seed in range(600)], 6000
        )
    )


def detect_entities(text: str, tagger) -> list[tuple[str, str]]:
    ((_, (spans, _)),) = tag(pa.array([text]), tagger)
    return [(kind, text[start:end]) for kind, start, end in spans]


def with_crf_fields(tagger, **parts):
    return replace(tagger, crf=replace(tagger.crf, **parts))


def without_skip_edges(tagger):
    edge_weights = tagger.crf.bonds.copy()
    edge_weights[GAP_KINDS:] = 0
    return with_crf_fields(tagger, bonds=edge_weights)


TEXT_FRAGMENTS = [
    *"@..  -+()aé1",
    "x.org",
    "255",
    "0256",
    "007",
    "1.2.3.4",
    "4111 1111",
    "1111",
    "+49 30",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_search_matches_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_character_runs_avoid_quadratic_backtracking():
    text = " ".join(
        ["a" * 10**6, "1" * 10**6 + ".1.1.1", "@a.b" * 10**5, "0" * 9000 + ".0.0.1"]
    )
    assert {span.kind for span in find_pattern_spans(text)} == {"email", "ip"}


def test_skip_edges_propagate_labels_to_distant_mentions(tagger):
    text = f"é Zorbin left. {generate_sentences(901)} “Dr. Quila Zorbin” {generate_sentences(902)} so ZORBIN said"
    names = [("person", name) for name in ("Zorbin", "Quila Zorbin", "ZORBIN")]
    assert detect_entities(text, tagger) == names
    assert detect_entities(text, without_skip_edges(tagger)) == names[1:2]
    assert detect_entities(text.replace("Dr.", "near"), tagger) == []


@pytest.mark.parametrize("marked", EXACT_EXAMPLES)
def test_detects_full_span_of_compound_and_lowercase_entities(tagger, marked):
    text, entities = unmarked(marked)
    assert detect_entities(text, tagger) == entities


@pytest.mark.parametrize(
    ("texts", "recall"), [(VARIED_EXAMPLES, 0.8), (UNSEEN_EXAMPLES, 0.6)]
)
def test_precision_and_recall_on_handwritten_examples(tagger, texts, recall):
    pairs = [
        (detect_entities(text, tagger), entities)
        for text, entities in map(unmarked, texts)
    ]
    true_positives = sum(
        (Counter(predicted) & Counter(expected)).total()
        for predicted, expected in pairs
    )
    predicted, expected = (sum(map(len, entity_lists)) for entity_lists in zip(*pairs))
    assert true_positives >= 0.85 * predicted and true_positives >= recall * expected


def test_evidence_accumulates_from_weak_but_not_neutral_mentions(tagger):
    weak_mentions = [
        "we asked Zorbin for it.",
        "then Zorbin said no.",
        "so I thanked Zorbin again.",
    ]
    assert [detect_entities(mention, tagger) for mention in weak_mentions] == [
        [],
        [],
        [],
    ]
    assert (
        detect_entities(" ".join(weak_mentions), tagger) == [("person", "Zorbin")] * 3
    )
    assert detect_entities(" ".join(weak_mentions), without_skip_edges(tagger)) == []

    neutral_text = " and Zorbin is there" * 2000
    assert (
        detect_entities(neutral_text, tagger)
        == detect_entities("Zorbin " * 2000, tagger)
        == []
    )
    assert (
        detect_entities("Dr. Zorbin" + neutral_text, tagger)
        == [("person", "Zorbin")] * 2001
    )


def test_graph_has_node_per_token_and_skip_edge_per_repeat(tagger):
    texts = pa.array(["the cat and The Cat and the", "", "the"])
    tokens = extract_token_features(texts, tagger.ordinary).tokens
    assert len(tagger.crf.infer(tokens).scores) == 8
    edges = list(zip(*build_edges(tokens, np.array([0, 0, 0, 0, 1, 0, 0, 0.0]))[:2]))
    assert edges == [*((i, i + 1) for i in range(6)), (4, 1), (0, 3), (2, 5), (0, 6)]


def test_non_convergence_is_reported_and_favors_recall(tagger):
    texts = pa.array(["Dr. Zorbin left and Zorbin returned", "nothing"])
    assert [result.converged for _, result in tag(texts, tagger)] == [True, True]
    zero_sweep_results = [
        result
        for _, result in tag(
            texts, with_crf_fields(tagger, schedule=PropagationSchedule(max_sweeps=0))
        )
    ]
    assert [result.converged for result in zero_sweep_results] == [False, True]
    assert any(
        start <= 20 and end >= 26 for _, start, end in zero_sweep_results[0].spans
    )


def test_labels_do_not_propagate_across_documents(tagger):
    texts = pa.array(["my name is Zorbin", "Zorbin is large", "ask Dr.", "Quila"])
    assert [len(result.spans) for _, result in tag(texts, tagger)] == [1, 0, 0, 0]


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(
        [generate_sentences(seed) for seed in range(600, 900)], 300, seed=1
    )
    texts = pa.array([text for text, _ in examples])
    tagged = [(text, result.spans) for text, result in tag(texts, tagger)]
    predicted, expected = (
        {(row, span) for row, (_, spans) in enumerate(texts) for span in spans}
        for texts in (tagged, examples)
    )
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("tails", "error"), [([1, 2, 3, 4], 1e-6), ([1, 2, 3, 0], 0.02)]
)
def test_belief_propagation_is_exact_on_chain_and_approximate_on_cycle(tails, error):
    rng = np.random.default_rng(7)
    unary_scores = rng.normal(size=(5, 2))
    edge_weights = rng.normal(size=(4, 2))
    edges = Edges(np.arange(4), np.array(tails), np.arange(4))
    labelings = np.eye(3)[list(product(range(3), repeat=5))][..., 1:]
    agreements = labelings[:, edges.heads] * labelings[:, edges.tails]
    weights = np.exp(
        (labelings * unary_scores).sum(axis=(1, 2))
        + (agreements * edge_weights).sum(axis=(1, 2))
    )
    beliefs = propagate_beliefs(
        unary_scores, edges, edge_weights, PropagationSchedule(tolerance=1e-9)
    )
    assert np.allclose(
        scores_to_probabilities(beliefs.scores),
        np.average(labelings, 0, weights),
        atol=error,
    )
    assert np.allclose(
        beliefs.agreements(edges, edge_weights),
        np.average(agreements, 0, weights),
        atol=error,
    )


def test_redaction_replaces_only_detected_spans(spark, tagger):
    long_text = generate_text(1, 50_000)
    cases = {
        None: None,
        "": "",
        "😀 a.b@c.org, +1 2.3.4.5 6789": "😀 [EMAIL], [PHONE]",
        'so token = "9f3c0a77b2e14d05c8" it is': 'so token = "[SECRET]" it is',
        "password: p@ss.word1!x2 ok": "password: [EMAIL] ok",
        "?!": "?!",
        f"{long_text} 4111-1111-1111-1111": f"{long_text} [CARD]",
    }
    rows = [(None, text, masked) for text, masked in cases.items()] * 2
    corpus_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(0)
    )
    redacted_df = redact(corpus_df, tagger)
    assert redacted_df.dtypes == corpus_df.dtypes
    assert redacted_df.filter(
        "text <=> source AND n_chars <=> length(source)"
    ).count() == len(rows)
    span_counts = [len(row.spans) for row in detect_pii(corpus_df, tagger).collect()]
    assert sorted(span_counts) == [0] * 6 + [1, 1, 1, 1, 2, 2, 3, 3]


def test_training_handles_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert redact(empty_df, learn_tagger(empty_df, max_examples=20)).count() == 0


def test_detects_sample_corpus_patterns_and_secrets_with_few_false_positives(
    spark, sample_dir
):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    false_positive_docs = 0
    for text, row in zip(
        texts, sorted(personal_data(spark, sample_dir).collect()), strict=True
    ):
        pattern_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        ]
        assert row.base_sha256 == sha256(",".join(pattern_spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in pattern_spans) for kind in PATTERN_KINDS
        )
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer(r'token = "(\w+)"', text)
        ]
        spans = set(row.spans.split(",")) - {""}
        assert (
            spans >= {*pattern_spans, *secret_spans}
            and row.n_spans == len(spans)
            and row.converged
        )
        false_positive_docs += spans != {*pattern_spans, *secret_spans}
    assert false_positive_docs <= len(texts) / 200


def test_tagger_trains_on_executor_and_matches_local_fit(spark):
    texts = sorted(
        f"The river rose by {n} feet that spring. Nobody left." for n in range(20)
    )
    corpus_df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = fit_tagger(generate_synthetic_examples(texts, 60))
    with cProfile.Profile() as driver_profile:
        actual = learn_tagger(corpus_df, max_examples=60)
    driver_calls = {name for _, _, name in pstats.Stats(driver_profile).stats}
    assert "learn_tagger" in driver_calls and "fit_tagger" not in driver_calls
    assert actual.ordinary == expected.ordinary
    for field in "features", "weights", "bonds":
        assert np.allclose(
            getattr(actual.crf, field), getattr(expected.crf, field), atol=1e-4
        )
