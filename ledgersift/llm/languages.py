"""Identify each document's language by picking the language model that compresses it best.

Each language has a byte-level context tree (see ``context_trees``), built from n-gram counts that
the executors compute on a bounded sample of whole labelled texts. The trees are then frozen, and a
single shuffle-free pass computes the exact code length of every text under each of them.
Predictions depend only on the text.

Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts if
there was no labelled training data. Long texts are processed in chunks, without truncation. Rows
are scored independently, so duplicate rows get the same prediction; training texts are
deduplicated. Ties go to the first language in code point order. An empty input produces no rows,
and other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from ledgersift.llm.context_trees import (
    BOUNDARY,
    MAX_ORDER,
    ContextTree,
    iter_byte_ngrams,
)
from ledgersift.llm.frames import valid_utf8_text
from ledgersift.llm.sampling import sample_texts
from ledgersift.runtime import materialize

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A context tree and a labelled document count for each of the ``languages``."""

    order: int
    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]
    populations: tuple[int, ...]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text under each language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for text_rows, starts, ngrams in iter_byte_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            sorted_idx = np.argsort(unique_ngrams)
            sorted_idx = sorted_idx[unique_ngrams[sorted_idx] & 0xFF != BOUNDARY]
            bits = np.zeros(len(unique_ngrams))
            for language_idx, tree in enumerate(self.trees):
                bits[sorted_idx] = tree.bits(unique_ngrams[sorted_idx])
                lengths[text_rows, language_idx] += np.add.reduceat(
                    bits[indices], starts
                )
        return lengths

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most probable language of each text and its probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        costs = self.code_lengths(texts) - np.log2(self.populations)
        probabilities = 1 / np.exp2(costs.min(axis=1, keepdims=True) - costs).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predicted = pa.array(self.languages).take(costs.argmin(axis=1))
        return pc.if_else(
            has_letter, predicted, UNDETERMINED
        ), probabilities * np.asarray(has_letter)


def train_language_model(
    documents: DataFrame,
    order: int = 4,
    max_bytes: int = 8 << 20,
    max_languages: int = 1_000,
) -> LanguageModel:
    """Train on the ``text`` of rows that have a ``lang``, using contexts of up to ``order`` bytes.

    The ``max_bytes`` sample budget is split equally across languages, and each exceeds its share
    by less than one text. This bounds the model size at ``order + 1`` entries per sampled byte.
    Language priors are computed from all rows, not just the sample. Raises ValueError if there are
    more than ``max_languages`` languages.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"a context has 1 to {MAX_ORDER} bytes")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for _, _, ngrams in iter_byte_ngrams(texts, order):
                    unique_ngrams, counts = np.unique(
                        ngrams[ngrams & 0xFF != BOUNDARY], return_counts=True
                    )
                    labels = pa.repeat(label, len(unique_ngrams))
                    yield pa.record_batch(
                        {"label": labels, "gram": unique_ngrams, "count": counts}
                    )

    labelled = documents.select(col("lang").cast("string"), valid_utf8_text()).toDF(
        "label", "text"
    )
    sample = materialize(sample_texts(labelled, max_bytes, max_languages))
    doc_counts = dict(sorted(sample.select("label", "population").distinct().collect()))
    partial_counts = sample.mapInArrow(
        count_ngrams, "label string, gram long, count long"
    )
    counts = (
        partial_counts.groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    def build_tree(language: str) -> ContextTree:
        lang_counts = counts.filter(pc.equal(counts["label"], language))
        return ContextTree.from_counts(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )

    trees = tuple(map(build_tree, doc_counts))
    return LanguageModel(order, tuple(doc_counts), trees, tuple(doc_counts.values()))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, replacing any columns with those names."""

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(model.predict(texts), ["lang_pred", "score"])

    prediction = predict_language(valid_utf8_text())
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )
