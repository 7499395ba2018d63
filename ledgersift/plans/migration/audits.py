"""Validate migration results against the cross-reference and the staged data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from ledgersift.functions.flags import RISK_RANKS, risk_rank
from ledgersift.operators.joins import flag_present, lookup_join
from ledgersift.operators.rows import first_per_key, stratified_sample, union_all
from ledgersift.plans.migration import customers
from ledgersift.runtime import materialize, materialize_with_metric

log = logging.getLogger(__name__)

# Cross-reference flag of the renumbered source whose watch flags the merged customer should have.
LEADING_FLAG = "2"


def sample_audit(
    buffer: DataFrame,
    key_map: DataFrame,
    merged_customers: DataFrame,
    seed: int,
    per_stratum: int = 1,
) -> DataFrame:
    """Spot-check ``per_stratum`` random sources per customer type, action and staged risk level.

    ``merged_customers`` has each customer's post-migration ``customer_type`` and ``risk_level``. The
    level must match the staged level, but may be higher for a customer of both banks. Anomalies are
    sorted first.
    """
    source_levels = array_intersect("risks.risk_level", lit(list(RISK_RANKS))).alias(
        "source_level"
    )
    upsert_keys = key_map.filter("action IN ('UPDATE', 'INSERT')")
    staged = customers.join_mapped_sources(buffer, upsert_keys, source_levels)
    merged_levels = merged_customers.filter("customer_type IN ('P', 'N')").selectExpr(
        "customer_key", "customer_type", "risk_level AS merged_level"
    )
    strata = ["customer_type", "action", "source_level"]
    report_columns = ["source_key", "target_no", "merged_level"]
    candidates = materialize(
        lookup_join(staged, merged_levels, "customer_key", "inner")
        .withColumn("source_level", explode("source_level"))
        .select(*strata, *report_columns)
    )
    stratum_sizes = candidates.groupBy(strata).agg(count("*").alias("candidates"))
    is_risk_raised = (col("action") == "UPDATE") & (
        risk_rank("merged_level") > risk_rank("source_level")
    )
    verdict = (
        when(expr("merged_level = source_level"), "OK")
        .when(expr("merged_level IS NULL"), "MISSING")
        .when(is_risk_raised, "OK_RAISED")
        .otherwise("MISMATCH")
    )
    return (
        stratified_sample(candidates, strata, ["source_key"], per_stratum, seed)
        .join(stratum_sizes, strata)
        .select(*strata, "candidates", *report_columns, verdict.alias("verdict"))
        .orderBy(col("verdict").startswith("OK"), *strata, "source_key")
    )


def find_flag_mask_differences(
    buffer: DataFrame, key_map: DataFrame, xref: DataFrame, extensions: DataFrame
) -> DataFrame:
    """Return renumbered sources whose watch flags differ from their customer's in ``extensions``.

    ``both_flags`` indicates the usual cause: another source was merged into the same number.
    """
    expected_masks = array_distinct("risks.flag_mask").alias("expected_mask")
    renumbered = customers.join_mapped_sources(
        buffer, key_map.filter(col("flag") == LEADING_FLAG), expected_masks
    )
    actual_masks = extensions.selectExpr("customer_key", "flag_mask AS actual_mask")
    mismatches = (
        lookup_join(renumbered, actual_masks, "customer_key", "inner")
        .withColumn("expected_mask", explode("expected_mask"))
        .filter("expected_mask <> actual_mask")
        .select("source_key", "expected_mask", "target_no", "actual_mask")
    )
    targets_with_both_flags = (
        customers.get_customer_mappings(xref)
        .filter(col("flag").isin(customers.MERGE_FLAG, LEADING_FLAG))
        .groupBy(col("mapped_no").alias("target_no"))
        .agg(expr("min(flag) <> max(flag) AS has_both"))
        .filter("has_both")
    )
    return flag_present(mismatches, targets_with_both_flags, "target_no", "both_flags")


def check_renumbering(decisions: DataFrame) -> tuple[DataFrame, int]:
    """Return the sources due for renumbering and the count not loaded under their new number."""
    source_counts = customers.key_map(decisions).groupBy("target_no").count()
    flagged = decisions.filter(col("flag").isin(customers.RENUMBER_FLAGS))
    to_renumber = flagged.filter("target_no <> source_no")
    checked = lookup_join(to_renumber, source_counts, "target_no").select(
        "source_key",
        "source_no",
        "target_no",
        "flag",
        "action",
        (~col("action").isin(customers.MAPPED_ACTIONS)).alias("mismatch"),
        coalesce("count", lit(0)).alias("sources_on_number"),
    )
    report, mismatch_count = materialize_with_metric(checked, count_if("mismatch"))
    log.info("%d customers were not loaded under their new number", mismatch_count)
    return report, mismatch_count


def find_conflicting_mappings(xref: DataFrame) -> DataFrame:
    """Return mappings that conflict with the applied (first) mapping for the same source number.

    A later row is often a correction, so review these before running the migration.
    """
    customer_mappings = customers.get_customer_mappings(xref).withColumn(
        "kind", lit("CUSTOMER")
    )
    account_mappings = xref.filter("kind = 'ACCOUNT'").selectExpr(
        "xref_id", "kind", "source_no", "target_no AS mapped_no"
    )
    key_columns = ["kind", "source_no"]
    mappings = union_all([customer_mappings, account_mappings])
    report_columns = ["xref_id", "mapped_no", "flag"]
    applied = first_per_key(mappings, key_columns, "xref_id").selectExpr(
        *key_columns, *(f"{name} AS applied_{name}" for name in report_columns)
    )
    return lookup_join(
        mappings.select(*key_columns, *report_columns), applied, key_columns, "inner"
    ).filter(
        "mapped_no IS DISTINCT FROM applied_mapped_no OR flag IS DISTINCT FROM applied_flag"
    )


def find_summed_mask_errors(buffer: DataFrame, key_map: DataFrame) -> DataFrame:
    """Return customers whose watch flags would be corrupted by summing masks instead of bitwise OR.

    Addition carries a shared bit into the next one: 2 + 10 clears PEP and falsely sets negative news.
    """
    return (
        customers.explode_mapped_items(buffer, key_map, "risks", "flag_mask")
        .selectExpr("target_no", "bigint(flag_mask) AS mask")
        .distinct()
        .groupBy("target_no")
        .agg(F.sum("mask").alias("summed_mask"), bit_or("mask").alias("combined_mask"))
        .filter("summed_mask <> combined_mask")
        .selectExpr(
            "*",
            "combined_mask & ~summed_mask AS lost_bits",
            "summed_mask & ~combined_mask AS invented_bits",
        )
    )
