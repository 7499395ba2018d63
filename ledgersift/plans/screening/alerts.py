"""Alert source and latency metrics for tuning the screening engine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    count_if,
    desc,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    percentile_approx,
    sort_array,
    to_date,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from ledgersift.functions import ColumnLike
from ledgersift.functions.dates import Period
from ledgersift.functions.lists import evaluate_once
from ledgersift.functions.text import match_key, without_line_breaks
from ledgersift.operators.rows import explode_children, top_n_per_key

# 2^14 registers give a standard error of 0.8%, so an estimate is almost certainly within 5%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
LATENCY_PERCENTILES = (50, 95, 99)


def get_top_trigger_terms(
    messages_df: DataFrame, period: Period, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` trigger terms per message field, with the field's total alert count."""
    in_period_df = messages_df.filter(period.contains("created"))
    term_counts_df = (
        in_period_df.select(inline(_flag_first_alerts()))
        .filter("field_path IS NOT NULL AND term <> ''")
        .groupBy("field_path", "term")
        .agg(
            count("*").alias("term_alerts"),
            count_if("first_in_message").alias("term_messages"),
            expr("count_if(verdict = 'FALSE_HIT') AS false_hits"),
        )
    )
    field_counts_df = (
        explode_children(in_period_df, "hits", ["field_path"])
        .groupBy("field_path")
        .count()
    )
    ranked_df = top_n_per_key(
        term_counts_df,
        ["field_path"],
        [desc("term_alerts"), "term"],
        top_n,
        "term_rank",
    )
    return ranked_df.join(field_counts_df, "field_path").selectExpr(
        "field_path",
        "term_rank",
        "term",
        "term_alerts",
        "term_messages",
        "false_hits",
        "count AS field_alerts",
    )


def _flag_first_alerts() -> Column:
    """Return a message's alerts, flagging the first occurrence of each field and term.

    Counting the flags gives the distinct message count without shuffling a row per message.
    """
    terms = transform("hits.term", _normalize_term)
    alerts = arrays_zip(
        F.col("hits.field_path"), terms.alias("term"), F.col("hits.verdict")
    )

    def flag_alerts(sorted_alerts: Column) -> Column:
        def flag_alert(alert: Column, index: Column) -> Column:
            previous = get(sorted_alerts, index - 1)
            is_duplicate = (previous.field_path == alert.field_path) & (
                previous.term == alert.term
            )
            return alert.withField("first_in_message", ~is_duplicate.eqNullSafe(True))

        return transform(sorted_alerts, flag_alert)

    return evaluate_once(sort_array(alerts), flag_alerts)


def estimate_term_reach(messages_df: DataFrame, period: Period) -> DataFrame:
    """Estimate the number of distinct party names and listed entities per trigger term.

    A term with high cardinality in both is generic, and a candidate for the engine's stop list.
    """
    in_period_df = messages_df.filter(period.contains("created"))
    return (
        explode_children(in_period_df, "hits", ["term", "detected_name", "entity_no"])
        .withColumn("term", _normalize_term("term"))
        .filter("term <> ''")
        .groupBy("term")
        .agg(
            count("*").alias("alerts"),
            _approx_count_distinct(
                match_key(without_line_breaks("detected_name"))
            ).alias("party_names"),
            _approx_count_distinct(F.col("entity_no")).alias("entities"),
        )
    )


def estimate_latency_percentiles(messages_df: DataFrame) -> DataFrame:
    """Estimate latency percentiles per day and message type, an early indicator of timeouts."""
    quantiles = [percentile / 100 for percentile in LATENCY_PERCENTILES]
    return (
        messages_df.filter("created IS NOT NULL AND elapsed_ms IS NOT NULL")
        .groupBy(to_date("created").alias("created_day"), "message_type")
        .agg(
            count("*").alias("messages"),
            F.max("elapsed_ms").alias("max_ms"),
            percentile_approx("elapsed_ms", quantiles, PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
        .withColumns(
            {f"p{p}_ms": F.col("found")[i] for i, p in enumerate(LATENCY_PERCENTILES)}
        )
        .drop("found")
    )


def _normalize_term(term: ColumnLike) -> Column:
    return upper(trim(term))


def _approx_count_distinct(col: Column) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings.
    hashed = when(col.isNotNull(), xxhash64(col))
    return hll_sketch_estimate(hll_sketch_agg(hashed, HLL_LG_CONFIG_K))
