from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from math import log2
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from ledgersift.llm import context_trees
from ledgersift.llm.context_trees import BOUNDARY, ContextTree, iter_byte_ngrams
from ledgersift.llm.languages import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from ledgersift.llm.queries import language_predictions
from ledgersift.llm.sampling import sample_texts
from ledgersift.llm.tables import read_table
from ledgersift.operators.rows import create_literal_df
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import get_executed_plan, rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SAMPLE_SENTENCES = {
    "en": "the quick brown fox jumps over the lazy dog while the others watch and think",
    "de": "der schnelle braune fuchs springt über den faulen hund und die anderen schauen zu",
    "el": "η γρήγορη καφέ αλεπού πηδά πάνω από τον τεμπέλη σκύλο",
}


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Return the PPM code length of ``text`` in bits, using exact per-byte probabilities."""

    def iter_byte_contexts(document: str):
        padded = bytes([BOUNDARY] * order) + document.encode()
        for i in range(order, len(padded)):
            yield [padded[i - size : i] for size in range(order, -1, -1)], padded[i]

    successors = defaultdict(Counter)
    for contexts, byte in (
        pair for example in training_texts for pair in iter_byte_contexts(example)
    ):
        for context in contexts:
            successors[context][byte] += 1

    def compute_probability(contexts: list[bytes], byte: int) -> Fraction:
        escape_prob, excluded = Fraction(1), set()
        for counts in (
            successors[context] for context in contexts if context in successors
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    return -sum(log2(compute_probability(*pair)) for pair in iter_byte_contexts(text))


def build_language_model(training_texts: list[str], order: int) -> LanguageModel:
    ngrams = np.concatenate(
        [chunk for *_, chunk in iter_byte_ngrams(pa.array(training_texts), order)]
    )
    ngram_counts = np.unique(ngrams[ngrams & 0xFF != BOUNDARY], return_counts=True)
    return LanguageModel(
        order, ("xx",), (ContextTree.from_counts(*ngram_counts, order),), (1,)
    )


TEXT_STRATEGY = st.text("ab \x00é😀", max_size=20)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(TEXT_STRATEGY, max_size=4),
    st.lists(TEXT_STRATEGY, min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_code_lengths_match_reference(training_texts, texts, order):
    training_texts = [*training_texts, "a"]
    with mock.patch.object(context_trees, "_BYTES_AT_ONCE", 24):
        actual = build_language_model(training_texts, order).code_lengths(
            pa.array(texts)
        )[:, 0]
    assert actual.tolist() == pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"the", b"xhe", b"xxe", b"\xff\xff\xff", b"123"])
def test_byte_probabilities_sum_to_one(context):
    (tree,) = build_language_model([SAMPLE_SENTENCES["en"]], order=3).trees
    ngrams = int.from_bytes(context, "little") << 8 | np.arange(256)
    assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


def test_scores_match_posteriors_from_reference_code_lengths(spark):
    texts_by_lang = {"a": ["abab abba", "baba"], "b": ["abcabc cab"]}
    training_rows = [
        (1, text, lang) for lang, texts in texts_by_lang.items() for text in texts
    ]
    training_df = create_literal_df(
        spark, training_rows + training_rows[:1], LABELLED_SCHEMA
    ).repartition(3)
    input_df = create_literal_df(spark, [(1, "abca", None)], LABELLED_SCHEMA)
    prediction = identify_languages(
        input_df, train_language_model(training_df, order=2)
    ).first()
    odds = {"a": 3, "b": 1}
    odds = {
        lang: odds[lang] * 2 ** -reference_code_length(texts_by_lang[lang], "abca", 2)
        for lang in odds
    }
    assert (prediction.lang_pred, prediction.score) == (
        "b",
        pytest.approx(odds["b"] / sum(odds.values())),
    )


def test_training_and_prediction_handle_edge_case_rows(spark):
    training_rows = [(None, text, lang) for lang, text in SAMPLE_SENTENCES.items()]
    training_rows += [
        (1, None, "fr"),
        (2, "", "fr"),
        (3, "unlabelled", None),
        (4, SAMPLE_SENTENCES["de"], "gsw"),
    ]
    model = train_language_model(
        with_clashing_columns(create_literal_df(spark, training_rows, LABELLED_SCHEMA))
    )
    assert model.languages == ("de", "el", "en", "gsw")

    long_text = SAMPLE_SENTENCES["de"] + " the fox and the dog" * 150_000
    cases = {
        None: "und",
        "": "und",
        "12 + ½ 😀": "und",
        "από": "el",
        "der hund": "de",
        long_text: "en",
    }
    input_df = create_literal_df(
        spark, [(None, *case) for case in cases.items()] * 2, LABELLED_SCHEMA
    )
    predictions = identify_languages(with_clashing_columns(input_df), model)
    assert predictions.filter("lang = lang_pred AND label = 'own'").count() == 2 * len(
        cases
    )
    scores = dict(rows(predictions, "lang", "score"))
    assert scores == pytest.approx({"und": 0, "de": 0.5, "el": 1, "en": 1}, abs=0.01)
    assert get_executed_plan(predictions).count("language(") == 1


def test_predicts_undetermined_without_training_labels(spark):
    empty_df = create_literal_df(spark, [], LABELLED_SCHEMA)
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    predictions = identify_languages(
        create_literal_df(spark, [(1, "word", None)], LABELLED_SCHEMA), model
    )
    assert rows(predictions, "lang_pred", "score") == [("und", 0.0)]


def test_sample_is_bounded_keeps_whole_texts_and_covers_all_labels(spark):
    texts = [("big", generate_text(n, 20)) for n in range(3000)] + [
        ("copied", "one text")
    ] * 3000
    df = create_literal_df(
        spark, [*texts, ("long", generate_text(1, 900))], "label string, text string"
    )
    sample = rows(sample_texts(df, max_bytes=3000, max_labels=3))
    assert sample[-2:] == [
        ("copied", "one text", 3000),
        ("long", generate_text(1, 900), 1),
    ]
    assert 1000 <= sum(len(text.encode()) for _, text, _ in sample[:-2]) < 1200
    assert sample == rows(sample_texts(df.repartition(7), max_bytes=3000, max_labels=3))
    with pytest.raises(ValueError, match="3 different labels"):
        sample_texts(df, max_bytes=3000, max_labels=2)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    corpus = read_table(spark, sample_dir, "documents")
    predictions = language_predictions(spark, sample_dir)
    joined_df = predictions.join(corpus, "doc_id")
    assert (
        joined_df.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.97
    )

    mislabelled_df = joined_df.withColumn("lang", expr("if(held_out, 'xx', lang)"))
    mislabelled_df.select(corpus.columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(language_predictions(spark, str(tmp_path))) == rows(predictions)
