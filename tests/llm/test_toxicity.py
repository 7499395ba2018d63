"""Tests for the toxicity classifier. The toxic and neutral sentences are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import struct

from ledgersift.llm.queries import toxicity_scores
from ledgersift.llm.tables import read_table
from ledgersift.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    train_toxicity_model,
    score_toxicity,
)
from ledgersift.operators.rows import create_literal_df
from tests.llm.support import documents, generate_text, with_clashing_columns

LABELS_SCHEMA = "doc_id long, toxic int"


def test_counterfactual_training_removes_false_positives_on_neutral_mentions(spark):
    rng = Random(8)
    insults = ["awful", "vile", "dreadful", "nasty", "rotten", "horrid"]

    def make_sentence(group: str, descriptor: str) -> str:
        return f"{generate_text(rng.random(), 5)} {group} people are {descriptor}"

    toxic_texts = [make_sentence("gay", rng.choice(insults)) for _ in range(80)]
    neutral_texts = [
        make_sentence(generate_text(seed, 1), generate_text(-seed, 1))
        for seed in range(240)
    ]
    corpus = documents(spark, enumerate(toxic_texts + neutral_texts))
    labels_df = create_literal_df(
        spark, [(n, int(n < 80)) for n in range(320)], LABELS_SCHEMA
    )
    biased_model, fair_model = (
        train_toxicity_model(corpus, labels_df, config)
        for config in (TrainingConfig(fairness=0), TrainingConfig())
    )

    neutral_mentions = pa.array([make_sentence("Gay", "here") for _ in range(20)])
    toxic_mentions = pa.array(
        [
            make_sentence(group, insult)
            for group in ("gay", "tall")
            for insult in insults
        ]
    )
    assert (biased_model.scores(neutral_mentions) >= 0.5).all() and (
        fair_model.scores(neutral_mentions) < 0.2
    ).all()
    assert (fair_model.scores(toxic_mentions) >= 0.5).all()


def test_scores_match_dense_newton_solver(spark):
    rng = Random(3)
    config = TrainingConfig(min_lift=1, min_evidence=-1, penalty=1.0)
    words = "gay women awful awfully rotten kind kindly table".split()
    texts = [" ".join(rng.choices(words, k=4)) for _ in range(60)]
    is_toxic = np.array(["awful" in text or rng.random() < 0.2 for text in texts])
    labels_df = create_literal_df(spark, enumerate(map(int, is_toxic)), LABELS_SCHEMA)
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df, config)

    def extract_features(text: str) -> Counter:
        word_forms = (
            [word, *(word[:n] for n in (4, 5, 6, 7)), word[-5:]]
            for word in text.split()
        )
        return Counter(feature for forms in word_forms for feature in enumerate(forms))

    def count_features(batch: list[str]) -> np.ndarray:
        return np.array(
            [
                [extract_features(text)[feature] for feature in features]
                for text in batch
            ]
        )

    def vectorize(batch: list[str]) -> np.ndarray:
        return np.c_[
            count_features(batch) * log_ratios / 1.04**0.75, np.ones(len(batch))
        ]

    features = list(extract_features(" ".join(texts)))
    prior = (is_toxic.sum() + 1) / (len(texts) + 2)
    doc_freqs = [
        (count_features(texts)[mask] > 0).sum(axis=0) for mask in (is_toxic, ~is_toxic)
    ]
    log_ratios = np.log((doc_freqs[0] / prior + 2) / (doc_freqs[1] / (1 - prior) + 2))
    counterfactuals = [
        variant
        for text in texts
        for variant in generate_counterfactuals(text, config.identity_terms, 3)
    ]
    deltas = vectorize(counterfactuals) - vectorize(texts).repeat(3, axis=0)
    penalty_matrix = config.fairness * deltas.T @ deltas + np.diag(
        [config.penalty] * len(features) + [0]
    )
    inputs = vectorize([*texts, ""])
    targets = np.append(is_toxic, 0)
    weights = np.zeros(len(features) + 1)
    for _ in range(20):
        scores = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * scores * (1 - scores) @ inputs + penalty_matrix
        weights -= np.linalg.solve(
            hessian, inputs.T @ (scores - targets) + penalty_matrix @ weights
        )
    assert np.allclose(model.scores(pa.array([*texts, ""])), scores, atol=0.01)


def test_counterfactuals_replace_only_whole_identity_terms():
    counterfactuals = generate_counterfactuals(
        "Men mend, many men", ["men", "women"], 2
    )
    assert (
        counterfactuals[0] == "some mend, many some"
        and " mend, many " in counterfactuals[1]
    )


def test_scoring_handles_edge_case_rows_and_missing_labels(spark):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, "hello"),
        (3, generate_text(1, 50_000)),
    ]
    corpus = with_clashing_columns(documents(spark, rows))
    for labels in ([], [(1, 0), (1, 0), (2, None), (None, 1), (3, 0), (77, 1)]):
        model = train_toxicity_model(
            corpus, create_literal_df(spark, labels, LABELS_SCHEMA)
        )
        assert (
            score_toxicity(corpus, model).filter("score >= 0 AND score < 0.5").count()
            == 5
        )
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_held_out_recall_and_precision_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_df = (
        predictions_df.filter("held_out").groupBy(struct("toxic", "predicted")).count()
    )
    counts = {tuple(cell): count for cell, count in confusion_df.collect()}
    assert counts[1, 1] > 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[1, 1] > 0.95 * (counts[1, 1] + counts.get((0, 1), 0))


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    scores = sorted(toxicity_scores(spark, str(data_dir)).collect())
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ scores[row["doc_id"]].held_out}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == scores
