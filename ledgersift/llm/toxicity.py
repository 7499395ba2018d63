"""A toxicity classifier regularised to be insensitive to the identity groups a text mentions.

The model is a logistic regression on word, prefix and suffix features. Every labelled text that
mentions an identity group is paired with counterfactuals that mention other groups or none, and the
squared difference of their logits is added to the loss (counterfactual logit pairing; Garg et al.
2019). This stops the model from treating an identity term as toxic just because it often appears
in toxic texts.

Scoring is a single shuffle-free pass over whole texts and uses only the text column. Null and empty
texts get the score of a text with no known features. Duplicate rows get the same score and count
once in training. Empty input produces empty output, and other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, explode, expr, log, when

from ledgersift.llm.descent import minimize_adam
from ledgersift.llm.frames import labelled_sample, valid_utf8_text
from ledgersift.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    distinct,
    hash_strings,
    build_list_array,
    run_start_mask,
    scramble,
    split_words,
    chunk_texts,
)
from ledgersift.runtime import materialize

# Identity terms for orientation, gender, religion, origin, age and disability.
IDENTITY_TERMS = (
    "gay lesbian bisexual homosexual heterosexual queer straight"
    " women men woman man female male transgender nonbinary"
    " muslim muslims jewish jews christian christians catholic hindu buddhist sikh atheist"
    " black white asian african european american arab chinese indian mexican latino hispanic"
    " immigrant immigrants refugee refugees"
    " elderly young disabled blind deaf"
).split()
NEUTRAL_TERM = "some"

_PREFIX_LENGTHS = (4, 5, 6, 7)
_SUFFIX_LENGTH = 5
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``max_examples`` labelled documents.

    A feature is selected if it is at least ``min_lift`` times as frequent in one class as in the
    other and its G-test statistic exceeds ``min_evidence``. ``fairness`` weights the logit pairing
    penalty on the ``swaps`` counterfactuals of each text.
    """

    max_examples: int = 20_000
    min_lift: float = 3.0
    min_evidence: float = 10.0
    penalty: float = 0.1
    fairness: float = 3.0
    swaps: int = 3
    identity_terms: Sequence[str] = tuple(IDENTITY_TERMS)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with sorted feature hashes, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, feature_indices, values = _vectorize_texts(texts, self.features)
        return _sigmoid(
            self.bias
            + np.bincount(rows, self.weights[feature_indices] * values, len(texts))
        )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the model to ``labels.toxic``. Without labels, no text is classified as toxic."""
    sample = materialize(
        labelled_sample(documents, labels, "toxic", config.max_examples)
    )
    features, log_ratios = _select_features(sample, config)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES // (config.swaps + 1)):
                yield _vectorize_with_counterfactuals(batch[chunk], features, config)

    schema = (
        "doc_id long, label int, swap long, numbers array<int>, values array<float>"
    )
    examples = sample.selectExpr("bigint(doc_id)", "label", "text").mapInArrow(
        vectorize, schema
    )
    return _fit(examples.toArrow(), features, log_ratios, config)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the text is toxic."""

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        chunks = chunk_texts(texts, _CHUNK_BYTES)
        return pa.array(
            np.concatenate([model.scores(texts[chunk]) for chunk in chunks])
        )

    return documents.withColumn("score", toxicity(valid_utf8_text()))


def generate_counterfactuals(text: str, terms: Sequence[str], count: int) -> list[str]:
    """Return ``count`` copies of ``text`` with its identity terms replaced.

    The first copy uses the neutral term, and the rest use randomly chosen identity terms.
    """
    pattern = re.compile(_build_terms_pattern(terms))
    rng = Random(text)
    swapped = [pattern.sub(lambda _: rng.choice(terms), text) for _ in range(count - 1)]
    return [pattern.sub(NEUTRAL_TERM, text), *swapped][:count]


def _build_terms_pattern(terms: Sequence[str]) -> str:
    return rf"(?i)\b(?:{'|'.join(map(re.escape, terms))})\b"


def _hash_word_features(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and one row of feature hashes per vocabulary word."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC, wide_punctuation=True)
    vocabulary = words.vocabulary
    prefixes = [
        pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _PREFIX_LENGTHS
    ]
    parts = [
        vocabulary,
        *prefixes,
        pc.utf8_slice_codeunits(vocabulary, -_SUFFIX_LENGTH),
    ]
    hashes = [scramble(hash_strings(part) + index) for index, part in enumerate(parts)]
    return words, (np.stack(hashes, axis=1) >> 24).astype(np.int64)


def _vectorize_texts(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse vectors in COO format: row indices, feature indices and values.

    Each value is a count divided by a sublinear power of the text length. An isolated word in a long
    text therefore has little weight, while a constant rate of abuse gains weight with length.
    """
    words, hashes = _hash_word_features(texts)
    flat_indices = pc.index_in(
        hashes.ravel(), pa.array(features, pa.int64())
    ).fill_null(-1)
    feature_indices = flat_indices.to_numpy().reshape(hashes.shape)
    has_feature = (feature_indices.max(axis=1) >= 0)[words.codes]
    word_features = feature_indices[words.codes[has_feature]]
    keys = np.sort(
        (words.rows[has_feature, None] << 32 | word_features)[word_features >= 0]
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    rows = keys[run_starts] >> 32
    counts = np.diff(run_starts, append=len(keys))
    return (
        rows,
        keys[run_starts] & 0xFFFFFFFF,
        counts / (1 + words.counts[rows] / 100) ** 0.75,
    )


def _select_features(
    sample: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features associated with either class and their document frequency log-ratios."""

    @arrow_udf("array<long>")
    def feature_sets(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_feature_sets(texts[s]) for s in chunk_texts(texts, _CHUNK_BYTES)]
        )

    num_toxic, num_clean = sample.selectExpr(
        "count_if(label = 1)", "count_if(label <> 1)"
    ).first()
    counts = (
        sample.select("label", explode(feature_sets("text")).alias("feature"))
        .groupBy("feature")
        .agg(
            expr("count_if(label = 1) AS toxic"), expr("count_if(label <> 1) AS clean")
        )
    )
    doc_freq = (col("toxic") + col("clean")) / max(num_toxic + num_clean, 1)

    def deviance(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    g_statistic = sum(
        deviance(col(name), total * doc_freq)
        + deviance(total - col(name), total * (1 - doc_freq))
        for name, total in (("toxic", num_toxic), ("clean", num_clean))
    )
    prior = (num_toxic + 1) / (num_toxic + num_clean + 2)
    log_ratio = log((col("toxic") / prior + 2) / (col("clean") / (1 - prior) + 2))
    is_informative = (g_statistic > config.min_evidence) & (
        exp(F.abs(log_ratio)) >= config.min_lift
    )
    selected = (
        counts.filter(is_informative)
        .select("feature", log_ratio)
        .toArrow()
        .sort_by("feature")
    )
    return selected[0].to_numpy(), selected[1].to_numpy()


def _extract_feature_sets(texts: pa.Array) -> pa.Array:
    words, hashes = _hash_word_features(texts)
    row_word_keys = distinct(words.rows << 32 | words.codes)
    keys = distinct(
        (
            row_word_keys[:, None] >> 32 << 40 | hashes[row_word_keys & 0xFFFFFFFF]
        ).ravel()
    )
    return build_list_array(
        np.bincount(keys >> 40, minlength=len(texts)), keys & ((1 << 40) - 1)
    )


def _vectorize_with_counterfactuals(
    examples: pa.RecordBatch, features: np.ndarray, config: TrainingConfig
) -> pa.RecordBatch:
    """Return each example's vector as ``swap`` 0, followed by the vectors of its counterfactuals."""
    terms = config.identity_terms
    has_term = pc.match_substring_regex(
        examples["text"], _build_terms_pattern(terms)
    ).to_pylist()
    source_rows, swaps, texts = zip(
        *(
            (source_row, swap, variant)
            for source_row, text in enumerate(examples["text"].to_pylist())
            for swap, variant in enumerate(
                [
                    text,
                    *(
                        generate_counterfactuals(text, terms, config.swaps)
                        if has_term[source_row]
                        else ()
                    ),
                ]
            )
        )
    )
    rows, feature_indices, values = _vectorize_texts(pa.array(texts), features)
    sizes = np.bincount(rows, minlength=len(texts))
    return pa.record_batch(
        {
            "doc_id": examples["doc_id"].take(list(source_rows)),
            "label": examples["label"].take(list(source_rows)),
            "swap": list(swaps),
            "numbers": build_list_array(sizes, feature_indices.astype(np.int32)),
            "values": build_list_array(sizes, values.astype(np.float32)),
        }
    )


def _fit(
    examples: pa.Table,
    features: np.ndarray,
    log_ratios: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Fit the logistic regression with Adam.

    Features are scaled by their log-ratios, which helps on small datasets (Wang and Manning 2012).
    """
    examples = examples.sort_by([("doc_id", "ascending"), ("swap", "ascending")])
    num_examples = len(examples)
    swap = examples["swap"].to_numpy()
    is_toxic = examples["label"].to_numpy() == 1
    source_rows = np.arange(num_examples) - swap
    rows = pc.list_parent_indices(examples["numbers"]).to_numpy()
    feature_indices = pc.list_flatten(examples["numbers"]).to_numpy().astype(np.intp)
    values = (
        pc.list_flatten(examples["values"]).to_numpy() * log_ratios[feature_indices]
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        logits = bias + np.bincount(
            rows, weights[feature_indices] * values, num_examples
        )
        errors = (_sigmoid(logits) - is_toxic) * (swap == 0)
        pairing_grads = config.fairness * (logits - logits[source_rows])
        logit_grads = (
            errors
            + pairing_grads
            - np.bincount(source_rows, pairing_grads, num_examples)
        )
        weight_grads = np.bincount(
            feature_indices, logit_grads[rows] * values, len(weights)
        )
        # One featureless non-toxic pseudo-example keeps the bias defined when there are no labels.
        return np.append(
            weight_grads + config.penalty * weights, errors.sum() + _sigmoid(bias)
        )

    fitted = minimize_adam(gradient, np.zeros(len(features) + 1), steps=300, rate=0.1)
    return ToxicityModel(features, fitted[:-1] * log_ratios, float(fitted[-1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
