"""Resolve the revisit records of a crawl to the content of their original responses.

A crawler stores no payload for a "304 Not Modified" response. Each such record is as-of joined to
the latest earlier full response for its canonical URL. If their validators match, it receives that
response's payload and headers, updated as an HTTP cache would update them (RFC 9111, sections 3.2
and 4.3.4).

The as-of join sorts only URLs, dates and row ids, in equally sized range partitions. A response is
then replicated once to each partition that may reference it, so the join tolerates any URL skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnull,
    last,
    lit,
    lower,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from ledgersift.llm.frames import evaluate_once, get_shuffle_partitions
from ledgersift.llm.warc import canonicalize_url, get_header
from ledgersift.operators.joins import lookup_join
from ledgersift.runtime import materialize

# A revisit must not update hop-by-hop headers or headers that describe the stored payload.
PROTECTED_HEADERS = (
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization"
    " proxy-connection te trailer transfer-encoding upgrade"
    " content-encoding content-length content-range content-type"
).split()

_RECORD_COLUMNS = "record_id", "url", "date", "profile", "payload_digest", "headers"
# ``lane`` salts the join key. A revisit uses this value if its response is in the same range
# partition, and its own partition id otherwise.
_DEFAULT_LANE = -1


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row for each revisit record or 304 response in the parsed ``records``.

    Rows have ``record_id, url, canonical_url, date, original_id, original_date`` and an ``outcome``:

    - ``resolved``: the only outcome for which the merged ``headers`` and ``payload`` are populated.
    - ``validator_mismatch``: the crawl did not capture the version that the server validated.
    - ``unverifiable``: the two records have no validator type in common.
    - ``no_earlier_response``: there is no untruncated 200 response strictly before it.
    - ``unusable``: its date or URL is null or unparseable.

    Ties between responses with the same date go to the greatest record id. Duplicate revisits yield
    duplicate rows, payloads are never truncated, and an empty table yields no rows. Other columns
    are ignored.
    """
    is_revisit = expr(
        "warc_type = 'revisit' OR (warc_type = 'response' AND status = 304)"
    )
    is_full_response = expr(
        "warc_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
    )
    numbered_df = materialize(
        records.filter(is_revisit | is_full_response).select(
            *_RECORD_COLUMNS,
            "payload",
            canonicalize_url(col("url")).alias("canonical_url"),
            is_full_response.alias("full"),
            monotonically_increasing_id().alias("number"),
        )
    )
    links, salts = _as_of_join(numbered_df)
    salt = explode(
        array_append(coalesce("lanes", array()), lit(_DEFAULT_LANE).cast("long"))
    )
    # Safe to broadcast: there is at most one salt per range partition, regardless of crawl size.
    originals = numbered_df.filter("full").join(broadcast(salts), "number", "left")
    originals = originals.select("number", salt, struct(*_RECORD_COLUMNS, "payload"))
    revisits = (
        numbered_df.filter("NOT full").drop("payload").join(links, "number", "left")
    )
    # Salt unmatched revisits by row id, or their null join keys would all go to one task.
    revisits = revisits.withColumn("lane", coalesce("lane", "number"))
    joined_df = lookup_join(
        revisits, originals.toDF("source", "lane", "original"), ["source", "lane"]
    )
    joined_df = joined_df.withColumn("outcome", _resolution_outcome())
    is_resolved = col("outcome") == "resolved"
    return joined_df.select(
        "record_id",
        "url",
        "canonical_url",
        "date",
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        "outcome",
        when(
            is_resolved, _merge_headers(col("original.headers"), col("headers"))
        ).alias("headers"),
        when(is_resolved, col("original.payload")).alias("payload"),
    )


def _as_of_join(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map each revisit's ``number`` to its latest earlier full response (``source``) and ``lane``.

    Each range partition is searched independently, with the last response of the preceding
    partitions carried over into it. The second DataFrame has the ``number`` of each carried-over
    response and its salts (``lanes``).
    """
    sort_cols = ["canonical_url", "date", "full", "record_id", "number"]
    events = records.select(sort_cols).dropna(subset=["canonical_url", "date"])
    events = events.repartitionByRange(get_shuffle_partitions(records), *sort_cols)
    partitioned_df = materialize(events.withColumn("range", spark_partition_id()))

    last_responses = partitioned_df.groupBy("range").agg(
        F.max(when(col("full"), struct(sort_cols))).alias("last")
    )
    # This unpartitioned window holds only one row per range partition.
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = last_responses.select(
        F.max("last").over(preceding_window).alias("last"), "range"
    ).dropna()
    carryover_df = carryover_df.selectExpr("last.*", "range", "bigint(range) AS lane")

    url_window = Window.partitionBy("range", "canonical_url").orderBy(sort_cols[1:])
    response = when(col("full"), struct(col("number").alias("source"), "lane"))
    combined_df = partitioned_df.withColumn("lane", lit(_DEFAULT_LANE)).union(
        carryover_df
    )
    linked_df = combined_df.withColumn(
        "link", last(response, ignorenulls=True).over(url_window)
    )
    salts = carryover_df.groupBy("number").agg(collect_list("lane").alias("lanes"))
    return linked_df.filter("NOT full").select("number", "link.*"), salts


def _resolution_outcome() -> Column:
    validators_match = _validators_match(col("original.headers"), col("headers"))
    digests_match = col("payload_digest") == col("original.payload_digest")
    digest_check = when(
        col("profile").endswith("identical-payload-digest"), digests_match
    )
    return (
        when(isnull("canonical_url") | isnull("date"), "unusable")
        .when(isnull("source"), "no_earlier_response")
        .otherwise(
            evaluate_once(digest_check.otherwise(validators_match), _validation_status)
        )
    )


def _validation_status(agree: Column) -> Column:
    return (
        when(agree, "resolved")
        .when(~agree, "validator_mismatch")
        .otherwise("unverifiable")
    )


def _validators_match(old: Column, new: Column) -> Column:
    """Compare ETags, else Last-Modified. A weak new ETag also matches its stored strong form."""
    old_etag = get_header(old, "etag")
    new_etag = get_header(new, "etag")
    etags_match = new_etag.isin(old_etag, concat(lit("W/"), old_etag))
    return coalesce(
        etags_match,
        get_header(old, "last-modified") == get_header(new, "last-modified"),
    )


def _merge_headers(old: Column, new: Column) -> Column:
    """Upsert the revisit's headers into the stored headers, skipping protected ones."""

    def has_name_in(header: Column, names: Column) -> Column:
        return array_contains(names, lower(header["name"]))

    def apply_updates(updates: Column) -> Column:
        updated_names = transform(updates["name"], lambda name: lower(name))
        return concat(
            F.filter(old, lambda header: ~has_name_in(header, updated_names)), updates
        )

    hop_by_hop_names = split(
        lower(coalesce(get_header(new, "connection"), lit(""))), r"\s*,\s*"
    )
    protected_names = concat(lit(PROTECTED_HEADERS), hop_by_hop_names)
    allowed_updates = evaluate_once(
        protected_names,
        lambda names: F.filter(new, lambda header: ~has_name_in(header, names)),
    )
    return coalesce(evaluate_once(allowed_updates, apply_updates), old)
