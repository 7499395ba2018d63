"""Mix sources to target weights, using only built-in expressions.

Every document gets a pseudorandom hash key. Each source is read in key order, repeating for
multiple epochs, and is cut off at the word where its budget runs out. The ordering and its prefix
sums are computed on a narrow table partitioned by key range, so no source has to fit in one task
and no text is sorted.

A null text has zero words, and a null source is treated as a separate source. Rows of a source
with the same ``doc_id``, including null, get the same key; if the cutoff falls on that key, they
split the remaining budget proportionally, rounded down. Very long texts are counted in full and
truncated like any other. An empty input produces no rows, and other columns pass through to the
mixed corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    explode,
    expr,
    floor,
    isnull,
    least,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgersift.llm.frames import (
    WORD_PATTERN,
    get_shuffle_partitions,
    text_or_empty,
    row_as_struct,
    replace_text,
)
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.numbering import add_row_numbers
from ledgersift.runtime import materialize

_KEY_BITS = 62
_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a mix.

    ``weights`` maps sources to weights, and unlisted sources get zero. If it is a sequence, the
    weights are assigned round-robin to the sources in code point order, nulls last. The total
    budget is ``scale`` times the corpus word count. No source is read more than ``max_epochs``
    times; any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    scale: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return one row per document: ``doc_id, source, size, source_size, target, taken``.

    ``taken`` is the number of words sampled from the document across all epochs. Per source, it
    sums to the target, rounded down.
    """
    doc_sizes = materialize(_add_source_key(documents, "doc_id"))
    return _apply_cutoffs(
        doc_sizes, _compute_cutoffs(doc_sizes, config), config
    ).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        (col("epochs") * col("size") + col("extra")).alias("taken"),
    )


def mix_documents(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus, with one row per document for each epoch that samples from it.

    Adds ``epoch`` (zero-based) and ``taken`` (words in this row), replacing any columns with those
    names. The document at a source's cutoff is truncated to fit the remaining budget.
    """
    cutoffs = _compute_cutoffs(
        materialize(_add_source_key(documents, "doc_id")), config
    )
    allocated = _apply_cutoffs(
        _add_source_key(documents, "doc_id", row_as_struct(documents).alias("row")),
        cutoffs,
        config,
    )
    epoch_rows = allocated.withColumn(
        "epoch", explode(sequence(lit(0), "epochs"))
    ).selectExpr("row", "size", "epoch", "if(epoch < epochs, size, extra) AS taken")
    text, taken = col("row.text"), col("taken")
    truncated_text = when(
        taken < col("size"), _truncate_to_words(text, taken)
    ).otherwise(text)
    row = col("row").withField("text", truncated_text)
    row = row.withField("epoch", col("epoch")).withField("taken", taken).alias("row")
    return replace_text(
        epoch_rows.filter(taken > 0).select(row).select("row.*"), col("text")
    )


def _add_source_key(documents: DataFrame, *cols: str | Column) -> DataFrame:
    """Select ``cols``, the word count ``size`` and the join key ``origin``.

    The key wraps the source in a struct so that joins on it are null-safe.
    """
    source_key = struct(col("source").cast("string").alias("source"))
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return documents.select(*cols, source_key.alias("origin"), word_count.alias("size"))


def _shuffle_key(config: MixConfig) -> Column:
    return shiftrightunsigned(xxhash64(lit(config.seed), "doc_id"), 64 - _KEY_BITS)


def _assign_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        by_source = {
            name: float(value)
            for name, value in config.weights.items()
            if name is not None
        }
        names = lit(list(by_source)).cast("array<string>")
        weight_map = map_from_arrays(
            names, lit(list(by_source.values())).cast("array<double>")
        )
        source = col("origin.source")
        weight = when(source.isNull(), float(config.weights.get(None, 0)))
        return sources.withColumn(
            "weight", coalesce(weight, weight_map[source], lit(0.0))
        )
    weight_array = lit([float(weight) for weight in config.weights])
    with_null_flag = sources.withColumn("unnamed", isnull("origin.source"))
    ranked = add_row_numbers(with_null_flag, ["unnamed", "origin"], "rank")
    return ranked.withColumn(
        "weight", weight_array[(col("rank") - 1) % len(config.weights)]
    )


def _allocate_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate a word target to each source by water-filling.

    The words per unit of weight are raised until the uncapped sources cover the remaining budget.
    """
    totals = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    sources = _assign_weights(totals, config)
    limit = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= limit
        remaining = F.sum("source_size") * config.scale - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_level = sources.select(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    return sources.select(
        "origin", "source_size", least(limit, weight * level).alias("target")
    )


def _compute_prefix_sums(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``words`` per source and key, and their exclusive prefix sum as ``before``."""
    range_width = (1 << _KEY_BITS) // (
        _RANGES_PER_PARTITION * get_shuffle_partitions(doc_sizes)
    )
    key_totals = doc_sizes.groupBy("origin", _shuffle_key(config).alias("key")).agg(
        F.sum("size").alias("words")
    )
    key_totals = key_totals.withColumn("range", expr(f"key DIV {range_width}"))

    def prefix_sum(order_col: str, *partition_cols: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("words")

    range_totals = key_totals.groupBy("origin", "range").agg(
        F.sum("words").alias("words")
    )
    range_offsets = range_totals.select(
        "origin", "range", prefix_sum("range", "origin").alias("start")
    )
    with_offsets = key_totals.join(range_offsets, ["origin", "range"])
    return with_offsets.withColumn(
        "before", col("start") + prefix_sum("key", "origin", "range")
    )


def _compute_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's target, number of full epochs and cutoff key for the partial epoch."""
    # The epsilon keeps an integer target from losing a word to floating-point error.
    budget = floor(col("target") + 1e-6)
    budgets = (
        _allocate_targets(doc_sizes, config)
        .withColumn("budget", budget)
        .selectExpr(
            "*",
            "budget DIV greatest(source_size, 1) AS epochs",
            "budget % greatest(source_size, 1) AS remainder",
        )
    )
    cutoff_keys = (
        lookup_join(_compute_prefix_sums(doc_sizes, config), budgets, "origin", "inner")
        .filter("before <= remainder AND remainder < before + words")
        .selectExpr(
            "origin",
            "key AS cut_key",
            "words AS cut_size",
            "remainder - before AS room",
        )
    )
    return materialize(budgets.join(cutoff_keys, "origin", "left"))


def _apply_cutoffs(df: DataFrame, cutoffs: DataFrame, config: MixConfig) -> DataFrame:
    """Join the source cutoffs and add ``extra``, the words sampled in the final partial epoch."""
    prorated_words = expr("CAST(room AS DECIMAL(19)) * size DIV cut_size")
    key = _shuffle_key(config)
    cut_key = col("cut_key")
    extra = (
        when(key < cut_key, col("size"))
        .when(key == cut_key, prorated_words)
        .otherwise(0)
    )
    return lookup_join(df, cutoffs, "origin").withColumn("extra", extra)


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    tail = element_at(split(text, lit(WORD_PATTERN), num_words.cast("int") + 1), -1)
    return left(text, length(text) - length(tail))
