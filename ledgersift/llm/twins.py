"""Prune large groups of candidate texts before pairwise comparison, without changing any link.

An n-gram that is unique to one text in a group adds to that text's size but not to any
intersection. This allows two optimisations:

* A text with too many unique n-grams to reach the similarity threshold is excluded from all
  comparisons. This is prefix filtering, with n-grams ordered rarest first.
* Texts with the same size and the same shared n-grams are *equivalent*. They are equally similar to
  any third text, so only one leader is compared and the rest inherit its links. Pages generated
  from one template are equivalent, however many there are and whether or not they reach the
  threshold with each other.

Both need one count of the groups' n-grams, with partial aggregation before the shuffle. That costs
more than the tiled comparison of small home buckets and of cores, so pruning is only applied to
oversized (``sprawling``) home buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_xor, col, count, count_if

from ledgersift.llm.link_tiles import LinkFinder, NodePlacement, find_shared_buckets
from ledgersift.llm.minhash import ngram_hash_sets
from ledgersift.llm.words import chunk_texts
from ledgersift.operators.joins import lookup_join
from ledgersift.runtime import materialize

_PROFILE_COLUMNS = ["fingerprint", "size", "shared"]
_CHUNK_BYTES = 1 << 19


def find_links_with_pruning(
    finder: LinkFinder, place_nodes: Callable[[LinkFinder], NodePlacement]
) -> DataFrame:
    """Return the finder's links, first pruning and reassigning the nodes of oversized home buckets."""
    placement = place_nodes(finder)
    if not placement.sprawling:
        return finder.links(placement)
    threshold = finder.similarity.bar

    def meets_threshold(union_size: Column) -> Column:
        return col("shared") * threshold.denominator >= union_size * threshold.numerator

    grouped_nodes = _group_equivalent_nodes(finder, finder.crowds(placement))
    is_follower = col("node") != col("leader")
    leaders = grouped_nodes.filter(~is_follower & meets_threshold(col("size")))
    members = find_shared_buckets(finder.members.join(leaders, "node", "left_semi"))
    with_totals = finder.texts.join(
        grouped_nodes.select("node", "total"), "node", "left"
    )
    texts = materialize(
        with_totals.selectExpr("node", "coalesce(total, copies) AS copies", "bytes")
    )
    pruned_placement = place_nodes(replace(finder, texts=texts, members=members))
    links = replace(finder, texts=texts).links(
        _merge_assignments(placement, grouped_nodes, pruned_placement)
    )

    leader_link_counts = links.groupBy(col("node").alias("leader")).agg(
        F.sum("links").alias("links")
    )
    inherited = lookup_join(
        grouped_nodes.filter(is_follower), leader_link_counts, "leader", "inner"
    )
    mutually_similar = grouped_nodes.filter(
        meets_threshold(2 * col("size") - col("shared"))
    )
    inferred_links = inherited.select("node", "leader", "links").union(
        mutually_similar.selectExpr("node", "leader", "total - copies")
    )
    return links.union(materialize(inferred_links.filter("links > 0")))


def _merge_assignments(
    original: NodePlacement, candidates: DataFrame, pruned: NodePlacement
) -> NodePlacement:
    """Use the ``pruned`` placement for ``candidates`` and the ``original`` one for all other nodes."""
    assignments = original.residents.join(candidates, "node", "left_anti").unionByName(
        pruned.residents
    )
    known = original.known.join(candidates, "node", "left_anti").union(pruned.known)
    return NodePlacement(materialize(assignments), known, pruned.sprawling)


def _group_equivalent_nodes(finder: LinkFinder, candidates: DataFrame) -> DataFrame:
    """Return each node's profile and ``copies``, with its group's ``leader`` and ``total`` copies."""
    profiles = _build_ngram_profiles(finder.bodies(candidates), finder.similarity.width)
    profiles = materialize(profiles.join(finder.texts.select("node", "copies"), "node"))
    aggregates = F.min("node").alias("leader"), F.sum("copies").alias("total")
    return materialize(
        lookup_join(
            profiles,
            profiles.groupBy(_PROFILE_COLUMNS).agg(*aggregates),
            _PROFILE_COLUMNS,
        )
    )


def _build_ngram_profiles(node_texts: DataFrame, ngram_size: int) -> DataFrame:
    """Return each node's ``size`` and the count and ``fingerprint`` of its ``shared`` n-grams.

    N-grams unique to one text are added a second time so that they cancel out of the XOR.
    """

    @arrow_udf("array<long>")
    def hashed_ngrams(texts: pa.Array) -> pa.Array:
        chunks = chunk_texts(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [ngram_hash_sets(texts[chunk], ngram_size) for chunk in chunks]
        )

    ngram_sets = materialize(
        node_texts.select("node", hashed_ngrams("text").alias("grams"))
    )
    ngrams = ngram_sets.selectExpr("node", "explode(grams) AS gram", "1 AS sign")
    ngram_counts = ngrams.groupBy("gram").agg(
        F.min("node").alias("node"), count("*").alias("texts")
    )
    unique_ngrams = ngram_counts.filter("texts = 1").selectExpr("node", "gram", "-1")
    return (
        ngrams.union(unique_ngrams)
        .groupBy("node")
        .agg(bit_xor("gram"), count_if(col("sign") > 0), F.sum("sign"))
        .toDF("node", *_PROFILE_COLUMNS)
    )
