"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

Exact duplicates are first collapsed into one representative text. The band hashes are then
shuffled, and texts that share no bucket need no further work. Only the remaining candidates have
their words shuffled, for verification on their full n-gram sets (see ``link_tiles``). Large groups
of candidates are pruned to the texts that can affect the result (see ``twins``).

Words are lowercased runs of non-whitespace characters. A row with a null id or no words is never
linked. Every other row is a separate document, so repeated rows are duplicates of each other. A
very long text is compared in full, in a tile with few other texts. The similarity threshold is
inclusive. Empty input returns no rows, and extra input columns never collide with internal ones.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    octet_length,
    sha2,
    struct,
    unhex,
)

from ledgersift.llm.frames import valid_utf8_text
from ledgersift.llm.link_tiles import (
    LinkFinder,
    NodePlacement,
    SimilarityConfig,
    find_connected_components,
    find_shared_buckets,
)
from ledgersift.llm.minhash import band_hashes
from ledgersift.llm.shards import BlockStore
from ledgersift.llm.twins import find_links_with_pruning
from ledgersift.llm.words import chunk_texts
from ledgersift.operators.joins import lookup_join
from ledgersift.runtime import materialize

# Small enough for a batch's n-gram hashes to fit in the CPU cache.
_BATCH_BYTES = 1 << 19


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, class_id, n_links, copy_of`` per document.

    ``n_links`` counts the other documents linked to it, including exact duplicates. ``class_id`` is
    the minimum id in its connected component, and ``copy_of`` the minimum id with the same text.
    """
    store = BlockStore(documents.select("doc_id", "text"))
    clustered = _assign_clusters(store, similarity, LinkFinder.for_counts)
    return clustered.select("doc_id", "class_id", "n_links", "copy_of")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row with the minimum id in each cluster, preserving all columns."""
    store = BlockStore(documents)
    duplicates = _assign_clusters(store, similarity, LinkFinder.for_classes).filter(
        "place <> keeper"
    )
    return store.picked(duplicates, inverse=True).select("row.*")


def _assign_clusters(
    store: BlockStore,
    similarity: SimilarityConfig,
    placement_fn: Callable[[LinkFinder], NodePlacement],
) -> DataFrame:
    """Return each row's cluster, its ``place``, and its representative's place as ``keeper``."""
    text = col("row.text")
    signature_cols = (
        unhex(sha2(text, 256)),
        octet_length(text),
        _lsh_buckets(similarity),
    )
    signatures = store.rows.select(
        "place", col("row.doc_id").cast("long"), *signature_cols
    )
    signatures = materialize(
        signatures.toDF("place", "doc_id", "digest", "bytes", "buckets")
    )
    unique_texts = materialize(
        signatures.filter("doc_id IS NOT NULL AND size(buckets) > 0")
        .groupBy("digest", "bytes", "buckets")
        .agg(
            F.min(struct("doc_id", "place")).alias("first"), count("*").alias("copies")
        )
        .withColumn("node", col("first.place"))
    )
    bucket_members = find_shared_buckets(
        unique_texts.select("node", explode("buckets").alias("bucket"))
    )
    link_results = find_links_with_pruning(
        LinkFinder(store, unique_texts, bucket_members, similarity), placement_fn
    )
    text_clusters = unique_texts.drop("buckets").join(
        _resolve_clusters(link_results, unique_texts), "node", "left"
    )
    rows = signatures.selectExpr(
        "place", "doc_id", "nvl2(doc_id, digest, NULL) AS digest"
    )
    return lookup_join(rows, text_clusters, "digest").selectExpr(
        "place",
        "coalesce(head, first).place AS keeper",
        "doc_id",
        "coalesce(head.doc_id, first.doc_id, doc_id) AS class_id",
        "coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links",
        "coalesce(first.doc_id, doc_id) AS copy_of",
    )


def _lsh_buckets(similarity: SimilarityConfig) -> Column:
    width = similarity.width
    banding = similarity.banding

    @arrow_udf("array<long>")
    def minhash_bands(texts: pa.Array) -> pa.Array:
        batches = chunk_texts(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [band_hashes(texts[batch], width, banding) for batch in batches]
        )

    return minhash_bands(valid_utf8_text("row.text"))


def _resolve_clusters(link_results: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each linked text's ``links`` count and its cluster's representative row as ``head``."""
    edges = link_results.filter("node <> root").selectExpr("node AS a", "root AS b")
    members = materialize(
        find_connected_components(edges).join(texts.select("node", "first"), "node")
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("head"))
    link_counts = link_results.groupBy("node").agg(F.sum("links").alias("links"))
    return link_counts.join(
        lookup_join(members, representatives, "component").select("node", "head"),
        "node",
        "left",
    )
