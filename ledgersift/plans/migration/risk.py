"""Merge staged risk data into the target, keeping the stricter assessment of each customer.

``aggregate_incoming_risk`` aggregates a customer's source records into one row. ``merge_ratings``
and ``merge_flags`` each add the target's ``old_*`` values and the merged values to that row, and
can be chained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, when

from ledgersift.functions.flags import (
    UNRATED,
    combine_masks,
    combine_flags,
    null_to_zero,
    risk_level,
    risk_rank,
)
from ledgersift.plans.migration.customers import explode_mapped_items

RATING_COLUMNS = [
    "risk_level",
    "risk_score",
    "sar_filed",
    "complex_structure",
    "restricted",
]
FLAG_COLUMNS = ["flag_mask", "bearer_shares", "answer"]

# Customer attributes denormalized onto risk cases; changes to them must be propagated.
CASE_ATTRIBUTES = [
    "complex_structure",
    "bearer_shares",
    "restricted",
    "flag_mask",
    "answer",
]
CASE_FAMILIES = ["ONBOARDING", "PERIODIC"]
CLOSED_CASE_STATUS = 3
RESCORE_FLAG = "C"


def aggregate_incoming_risk(buffer: DataFrame, key_map: DataFrame) -> DataFrame:
    """Aggregate staged ratings into one row of ``in_*`` values per target customer."""
    boolean_fields = [
        "sar_filed",
        "complex_structure",
        "restricted",
        "bearer_shares",
        "answer",
    ]
    fields = ["risk_level", "risk_score", "flag_mask", *boolean_fields]
    staged_ratings = explode_mapped_items(buffer, key_map, "risks", *fields)
    ranked = staged_ratings.withColumn("rank", risk_rank("risk_level"))
    return ranked.groupBy("customer_key", "target_no").agg(
        F.max("rank").alias("in_rank"),
        expr(f"max(if(rank > {UNRATED}, risk_score, NULL)) AS in_risk_score"),
        bit_or("flag_mask").alias("in_flag_mask"),
        *(expr(f"bool_or({name}) AS in_{name}") for name in boolean_fields),
    )


def merge_ratings(incoming: DataFrame, customers: DataFrame) -> DataFrame:
    """Merge ratings, keeping the higher risk level and its score, or the higher score on a tie."""
    existing = customers.withColumn("restricted", col("restricted") == "Y")
    in_rank = col("in_rank")
    old_rank = risk_rank("old_risk_level")
    is_higher_level = in_rank > old_rank
    is_higher_score = (in_rank == old_rank) & (
        null_to_zero("in_risk_score") > null_to_zero("old_risk_score")
    )
    score = when(is_higher_level | is_higher_score, col("in_risk_score")).otherwise(
        col("old_risk_score")
    )
    return _join_existing_values(incoming, existing, *RATING_COLUMNS).withColumns(
        {
            "risk_level": when(is_higher_level, risk_level(in_rank)).otherwise(
                col("old_risk_level")
            ),
            "risk_score": score.cast("decimal(20,2)"),
            "sar_filed": combine_flags("old_sar_filed", "in_sar_filed"),
            "complex_structure": combine_flags(
                "old_complex_structure", "in_complex_structure"
            ),
            "restricted": combine_flags("old_restricted", "in_restricted"),
        }
    )


def merge_flags(
    incoming: DataFrame, extensions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Merge watch flags and questionnaire answers, never clearing a flag that is set.

    An incoming "no" is treated as unanswered, so the existing answer is preserved.
    """
    extensions = extensions.withColumn("extension", lit(True))
    joined = _join_existing_values(
        incoming, extensions, "extension", "flag_mask", "bearer_shares"
    )
    return _join_existing_values(joined, answers, "answer").withColumns(
        {
            "operation": expr("if(old_extension, 'UPDATE', 'INSERT')"),
            "old_flag_mask": null_to_zero("old_flag_mask"),
            "flag_mask": combine_masks("old_flag_mask", "in_flag_mask"),
            "bearer_shares": combine_flags("old_bearer_shares", "in_bearer_shares"),
            "answer": expr("if(in_answer, true, old_answer)"),
        }
    )


def find_attribute_changes(merged: DataFrame) -> DataFrame:
    """Return one row per customer and changed case attribute, with old and new values as strings."""
    stack_args = ", ".join(
        f"'{name}', string(old_{name}), string({name})" for name in CASE_ATTRIBUTES
    )
    unpivot_expr = f"stack({len(CASE_ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)"
    return merged.selectExpr("target_no", unpivot_expr).filter(
        "old_value IS DISTINCT FROM new_value"
    )


def update_open_cases(merged: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the open cases of changed customers, updated and flagged for rescoring."""
    change_conditions = {
        name: f"old_{name} IS DISTINCT FROM {name}" for name in CASE_ATTRIBUTES
    }
    changes = merged.filter(" OR ".join(change_conditions.values())).selectExpr(
        "customer_key",
        "target_no",
        # A merge never sets a value to null, so null can safely represent "unchanged".
        *(
            f"if({condition}, {name}, NULL) AS new_{name}"
            for name, condition in change_conditions.items()
        ),
    )
    open_cases = cases.filter(
        col("family").isin(CASE_FAMILIES) & (col("status") != CLOSED_CASE_STATUS)
    )

    def choose_by_family(onboarding: Column, periodic: Column) -> Column:
        return when(col("family") == "ONBOARDING", onboarding).otherwise(periodic)

    new_mask = col("new_flag_mask")
    return open_cases.join(changes, "customer_key").select(
        "customer_key",
        "target_no",
        "case_no",
        "family",
        "batch_no",
        choose_by_family(
            onboarding=combine_flags("complex_structure", "new_complex_structure"),
            periodic=coalesce("new_complex_structure", "complex_structure"),
        ).alias("complex_structure"),
        combine_flags("bearer_shares", "new_bearer_shares").alias("bearer_shares"),
        choose_by_family(
            onboarding=expr("if(new_restricted, true, restricted)"),
            periodic=combine_flags("restricted", "new_restricted"),
        ).alias("restricted"),
        coalesce(new_mask.bitwiseOR(null_to_zero("flag_mask")), "flag_mask").alias(
            "flag_mask"
        ),
        coalesce("new_answer", "answer").alias("answer"),
        lit(RESCORE_FLAG).alias("rescore"),
    )


def _join_existing_values(
    incoming: DataFrame, existing: DataFrame, *columns: str
) -> DataFrame:
    old_values = existing.selectExpr(
        "customer_key", *(f"{name} AS old_{name}" for name in columns)
    )
    return incoming.join(old_values, "customer_key", "left")
