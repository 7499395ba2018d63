"""Compare two replays of the same payment messages, such as before and after an engine upgrade.

A replay appends a suffix to each reference to bypass the engine's duplicate check. The reference
without that suffix is the key used to match messages across runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    count,
    explode,
    expr,
    inline_outer,
    left,
    length,
    lit,
    when,
)

from ledgersift.functions.dates import Period
from ledgersift.functions.lists import select_item_fields
from ledgersift.functions.text import (
    has_text,
    match_key,
    null_to_empty,
    without_line_breaks,
)
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.rows import union_all
from ledgersift.runtime import concurrently
from ledgersift.sources.folders import StorageFormat
from ledgersift.sources.warehouse import Warehouse

SUMMARY = "replay_summary"
REFERENCES = "replay_references"


@dataclass(frozen=True)
class Replays:
    """The time periods of runs A and B, and the length of the suffix appended to each reference."""

    a: Period
    b: Period
    suffix_length: int = 1

    def messages(self, messages: DataFrame) -> DataFrame:
        """Return the messages of both runs with a ``run`` column, using a single scan."""
        in_a = self.a.contains("created")
        in_b = self.b.contains("created")
        runs = explode(array(when(in_a, "A"), when(in_b, "B")))
        return (
            messages.filter(in_a | in_b)
            .withColumn("run", runs)
            .filter("run IS NOT NULL")
        )

    def matchable(self, messages: DataFrame) -> DataFrame:
        """Filter :meth:`messages` to those with a reference, and add ``base_reference``."""
        reference = match_key("reference")
        base_reference = left(reference, length(reference) - self.suffix_length)
        with_reference = self.messages(messages).filter(has_text("reference"))
        return with_reference.withColumn("base_reference", base_reference)

    def hits(self, messages: DataFrame, *fields: str) -> DataFrame:
        """Explode hits into the given fields; a message without hits yields one row of nulls."""
        pruned = self.matchable(
            messages.withColumn("hits", select_item_fields("hits", fields))
        )
        return pruned.select(
            "run", "base_reference", "message_type", inline_outer("hits")
        )


def get_distinct_hits(messages: DataFrame, replays: Replays) -> DataFrame:
    """Return the distinct hits of both runs, with line breaks removed from names."""
    hits = replays.hits(
        messages, "detected_name", "list_name", "entity_no", "rule_code"
    )
    cleaned_names = {
        name: without_line_breaks(name) for name in ("detected_name", "list_name")
    }
    return hits.withColumns(cleaned_names).distinct()


def one_sided_hits(messages: DataFrame, replays: Replays) -> DataFrame:
    """Return the hits found in only one run, using one aggregation instead of a full outer join."""
    name_key = null_to_empty(match_key(without_line_breaks("detected_name")))
    hits = replays.hits(messages, "detected_name", "entity_no").withColumn(
        "detected_name", name_key
    )
    key_columns = ["base_reference", "detected_name", "entity_no"]
    unmatched = _flag_run_presence(hits, *key_columns).filter("in_a <> in_b")
    return unmatched.selectExpr(*key_columns, "if(in_a, 'A', 'B') AS only_in")


def classify_entity_changes(messages: DataFrame, replays: Replays) -> DataFrame:
    """Label each message-entity pair as IDENTICAL, CHANGED, NEW in run B or MISSING from run B."""
    pairs = _flag_run_presence(
        replays.hits(messages, "entity_no"), "base_reference", "entity_no"
    )
    # Few messages appear in only one run, so this side of the join stays small.
    unmatched = _flag_run_presence(
        replays.matchable(messages), "base_reference"
    ).filter("in_a <> in_b")
    status_lookup = unmatched.selectExpr(
        "base_reference", "if(in_a, 'MISSING', 'NEW') AS status"
    )
    status = expr("if(in_a AND in_b, 'IDENTICAL', coalesce(status, 'CHANGED'))")
    return lookup_join(pairs, status_lookup, "base_reference").withColumn(
        "status", status
    )


def find_coverage_gaps(
    messages: DataFrame, live_period: Period, replays: Replays
) -> DataFrame:
    """Return the references from ``live_period`` that a run did not screen exactly once.

    Each gap is labeled NOT_SENT, FAILED or REPEATED. Hit comparisons are not meaningful for these
    references until they have been resubmitted.
    """
    originals = messages.filter(
        live_period.contains("created") & has_text("reference")
    ).select(
        match_key("reference").alias("base_reference"),
        explode(lit(["A", "B"])).alias("run"),
        lit(True).alias("is_live"),
    )
    replayed = replays.matchable(messages).select("base_reference", "run", "outcome")
    gap_expr = "CASE WHEN sent = 0 THEN 'NOT_SENT' WHEN succeeded = 0 THEN 'FAILED' ELSE 'REPEATED' END"
    return (
        union_all([originals, replayed])
        .groupBy("run", "base_reference")
        .agg(
            bool_or("is_live").alias("was_live"),
            expr("count_if(is_live IS NULL) AS sent"),
            expr("count_if(outcome = 'SUCCESS') AS succeeded"),
        )
        .filter("was_live AND succeeded <> 1")
        .selectExpr("run", "base_reference", "sent", "succeeded", f"{gap_expr} AS gap")
    )


def summarize_results(messages: DataFrame, replays: Replays) -> DataFrame:
    """Aggregate submissions, successes, failures and timings by run, bank and message type."""
    return (
        replays.messages(messages)
        .groupBy("run", "bank", "message_type")
        .agg(
            count("*").alias("total"),
            expr("count_if(outcome <=> 'SUCCESS') AS succeeded"),
            expr("count_if(NOT outcome <=> 'SUCCESS') AS failed"),
            expr("coalesce(sum(elapsed_ms), 0) AS elapsed_ms"),
            F.min("created").alias("first_created"),
            F.max("created").alias("last_created"),
        )
    )


def publish_results(
    messages: DataFrame, replays: Replays, warehouse: Warehouse
) -> None:
    """Publish the summary, plus each run's references for tracing messages in the engine."""
    references = replays.messages(messages).select("reference", "outcome", "run")
    with warehouse.publish() as publication:
        concurrently(
            warehouse.spark,
            partial(publication.replace, SUMMARY, summarize_results(messages, replays)),
            partial(
                publication.replace,
                REFERENCES,
                references,
                StorageFormat(partition_by="run"),
            ),
        )


def _flag_run_presence(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        expr("bool_or(run = 'A') AS in_a"), expr("bool_or(run = 'B') AS in_b")
    )
