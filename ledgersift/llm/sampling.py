"""Sample whole texts for training within a byte budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from ledgersift.operators.joins import lookup_join
from ledgersift.runtime import materialize_with_metric

_SAMPLE_HASH_RANGE = 1 << 52


def sample_texts(texts: DataFrame, max_bytes: int, max_labels: int = 1) -> DataFrame:
    """Sample distinct whole texts per label from rows with a ``label`` and a non-empty ``text``.

    ``max_bytes`` is divided equally among the labels. Texts are selected in hash order until the
    label's budget is reached, so it is exceeded by less than one text. ``population`` is the label's
    row count before sampling. Raises ``ValueError`` if there are more than ``max_labels`` labels,
    rather than dropping any.
    """
    valid_df = texts.filter("label IS NOT NULL AND text <> ''").withColumns(
        {
            "bytes": octet_length("text"),
            "ticket": pmod(xxhash64("text"), lit(_SAMPLE_HASH_RANGE)),
        }
    )
    label_stats = valid_df.groupBy("label").agg(
        count("*").alias("population"),
        F.sum("bytes").alias("supply"),
        F.min("ticket").alias("first"),
    )
    label_stats, n_labels = materialize_with_metric(label_stats, count("*"))
    if n_labels > max_labels:
        raise ValueError(
            f"there are {n_labels} different labels, and {max_labels} are allowed"
        )
    bytes_per_label = max_bytes / max(n_labels, 1)

    # Pre-filter on the hash so that only about twice each label's budget is shuffled.
    sample_fraction = 2 * bytes_per_label / col("supply") + 50 / col("population")
    is_candidate = col("ticket") <= greatest(
        "first", sample_fraction * _SAMPLE_HASH_RANGE
    )
    candidates = (
        lookup_join(valid_df, label_stats, "label", "inner")
        .filter(is_candidate)
        .distinct()
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy("ticket", "text")
    )
    sample_df = candidates.withColumn("before", cumulative_bytes - col("bytes")).filter(
        col("before") < bytes_per_label
    )
    return sample_df.select("label", "text", "population")
