"""Predefined corpus reports. Each takes a SparkSession and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from ledgersift.llm.decontamination import compute_contamination
from ledgersift.llm.jaccard_join import cluster_near_duplicates
from ledgersift.llm.languages import identify_languages, train_language_model
from ledgersift.llm.mixing import plan_mix
from ledgersift.llm.phrase_index import build_index
from ledgersift.llm.pii import detect_pii, learn_tagger
from ledgersift.llm.pii_patterns import PATTERN_KINDS
from ledgersift.llm.quality import evaluate_quality, learn_quality_rules
from ledgersift.llm.ranking import rank_documents
from ledgersift.llm.repeats import remove_repeats
from ledgersift.llm.tables import read_table
from ledgersift.llm.term_index import build_term_index
from ledgersift.llm.token_counts import count_tokens, load_vocabulary
from ledgersift.llm.toxicity import train_toxicity_model, score_toxicity

VOCABULARY_FILE = "piece_bpe_32k.model"


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that the default data mix takes from each document."""
    plan = plan_mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_counts(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's SentencePiece tokens by best-scoring segmentation and by BPE merges.

    The default vocabulary is read from ``$TOKENIZER_DIR``. It is a BPE model, so ``n_merge_tokens``
    matches the output of its own encoder.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    documents = read_table(spark, folder, "documents")
    counts = count_tokens(documents, load_vocabulary(path), merges=True)
    return counts.select("doc_id", "n_tokens", "n_merge_tokens")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned rules."""
    documents = read_table(spark, folder, "documents")
    rules = learn_quality_rules(documents, read_table(spark, folder, "labels"))
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "rule"
    return evaluate_quality(documents, rules).select("doc_id", *stat_cols, *result_cols)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's coverage by repeated 400-byte substrings and a hash of the remainder.

    The last two columns describe passages of over 50 words that also occur in another document.
    """
    return remove_repeats(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (total, p) -> total + p.end - p.start) AS n_passage_bytes",
        "size(passages) > 0 AS has_repeated_passage",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and edge count at a 5-gram Jaccard similarity of >= 0.8."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count within benchmark 13-grams and the items it matches."""
    index = build_index(read_table(spark, folder, "documents"))
    return compute_contamination(
        index, read_table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of its pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    documents = read_table(spark, folder, "documents")
    return detect_pii(documents, learn_tagger(documents)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
        "converged",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 20% holdout."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_holdout()
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    index = build_term_index(read_table(spark, folder, "documents"))
    return rank_documents(index, read_table(spark, folder, "benchmark"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but a 20% holdout."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_holdout()
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
