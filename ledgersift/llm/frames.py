"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLE_HASH_RANGE = 1 << 40


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return struct(*map(quoted, df.columns))


def replace_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if that column exists."""
    updated = documents.withColumn("text", text)
    n_chars_type = dict(documents.dtypes).get("n_chars")
    return (
        updated.withColumn("n_chars", length("text").cast(n_chars_type))
        if n_chars_type
        else updated
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, *columns: Column | str
) -> DataFrame:
    """Return ``columns`` for at most ``max_rows`` rows, sampled and ordered by the hash of ``key``.

    Rows are filtered by a hash threshold before the limit, so the cost of the final step does not
    grow with the number of partitions.
    """
    sample_hash = pmod(xxhash64(lit("sample"), key), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 50) / max(df.count(), 1))
    sampled = df.filter(sample_hash < fraction * _SAMPLE_HASH_RANGE).select(
        sample_hash, struct(*columns)
    )
    return (
        sampled.toDF("ticket", "row")
        .orderBy("ticket", "row")
        .limit(max_rows)
        .select("row.*")
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample ``doc_id, text, label`` for at most ``max_rows`` ids with a 0/1 label in ``label_col``.

    Null labels and ids are ignored. Duplicate ids resolve to their maximum label and text.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isNotNull())
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = matched_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )
    sampled_labels = broadcast(
        bounded_sample(doc_labels, "doc_id", max_rows, "doc_id", "label")
    )
    texts = documents.select("doc_id", valid_utf8_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    repartitioned = texts.repartition(get_shuffle_partitions(texts), "doc_id")
    return repartitioned.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
