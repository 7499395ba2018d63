"""Merkle manifest of a corpus: a root hash covering every row, with inclusion proofs.

Each row is a leaf. A source's leaves, ordered by id, hash to its ``subroot``, and the subroots,
ordered by source, hash to the ``root``. The tree is persistent (Driscoll et al. 1989): editing a
leaf creates a new version that copies only that leaf's ancestors, first within its aligned block
and then along the block's path to the root (``spine``), and shares every other node. Versions are
never grouped into one task, so rows may be arbitrarily skewed across sources. Only built-in
expressions are used, and texts are never shuffled.

A null field is hashed as ``-`` to distinguish it from an empty one, and long texts are hashed in
full. Null sources and ids sort first, and rows with the same id are ordered by leaf hash. Every
row is a leaf, including duplicates. An empty table has no leaves and no root. Columns other than
the hashed fields are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    element_at,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
)

from ledgersift.filesystem import StoragePath
from ledgersift.llm.frames import quoted
from ledgersift.llm.hash_trees import (
    recompute_ancestors,
    build_merkle_forest,
    join_nodes_to_blocks,
)
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.numbering import add_row_numbers
from ledgersift.runtime import materialize, materialize_with_metric, create_scratch_dir

DEFAULT_HASH_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_MANIFEST_FILE = "manifest.json"


class Manifest:
    """A manifest loaded from ``directory``, with its ``root``, hashed ``fields`` and ``leaves``."""

    def __init__(self, spark: SparkSession, directory: str):
        metadata = json.loads(
            (StoragePath(spark, directory) / _MANIFEST_FILE).read_text()
        )
        self.root: str | None = metadata["root"]
        self.fields: list[str] = metadata["fields"]
        self.leaves = spark.read.parquet(f"{directory}/leaves")
        self._blocks = spark.read.parquet(f"{directory}/blocks")

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id, source, leaf, subroot, root`` and its Merkle ``path``."""
        return self._proved(self.leaves)

    def versions(self, edits: DataFrame) -> DataFrame:
        """Return :meth:`proofs`, each with the tree version in which only that leaf is edited.

        ``edits`` maps ``leaf`` digests to their ``new_leaf``. ``copies`` lists the recomputed
        digests from the leaf up to ``folded_root``, and ``verified`` is true if that equals the
        manifest's root. A leaf without an edit is used unchanged, which verifies its proof.
        """
        leaves = lookup_join(
            self.leaves, edits.select("leaf", "new_leaf").distinct(), "leaf"
        )
        block_digests = recompute_ancestors(
            array(coalesce("new_leaf", "leaf")), col("steps")
        )
        return (
            self._proved(
                leaves, recompute_ancestors(block_digests, col("spine")).alias("copies")
            )
            .withColumn("folded_root", element_at("copies", -1))
            .withColumn("verified", col("folded_root") == col("root"))
        )

    def differences(self, documents: DataFrame) -> DataFrame:
        """Return the leaves whose count in ``documents`` differs from the manifest.

        The result is empty if the table is intact. A modified row appears twice under its
        ``doc_id``, with a ``surplus`` of -1 and of 1.
        """
        expected = self.leaves.select(
            "doc_id", "source", "leaf", lit(-1).alias("surplus")
        )
        combined = expected.union(
            _build_leaves(documents, self.fields).withColumn("surplus", lit(1))
        )
        net_counts = combined.groupBy("doc_id", "source", "leaf").agg(
            F.sum("surplus").alias("surplus")
        )
        return net_counts.filter("surplus <> 0")

    def _proved(self, leaves: DataFrame, *extra_cols: Column) -> DataFrame:
        path = concat("steps", "spine").alias("path")
        joined = join_nodes_to_blocks(leaves, self._blocks)
        return joined.select(
            "doc_id", "source", "leaf", "subroot", "root", path, *extra_cols
        )


def build_manifest(
    documents: DataFrame,
    directory: str | None = None,
    fields: Sequence[str] = DEFAULT_HASH_FIELDS,
) -> Manifest:
    """Hash the ``fields`` of all rows and write the tree to a new ``directory`` or scratch space.

    The metadata file holding the root is written last, so it marks the directory as complete.
    """
    spark = documents.sparkSession
    directory = directory or create_scratch_dir(spark, "manifest")
    positioned, num_sources = _assign_leaf_positions(_build_leaves(documents, fields))
    positioned.write.parquet(f"{directory}/leaves")
    leaves = spark.read.schema(positioned.schema).parquet(f"{directory}/leaves")
    blocks = build_merkle_forest(
        leaves.withColumnRenamed("leaf", "digest"), num_sources
    )
    blocks.write.parquet(f"{directory}/blocks")
    first_block = (
        spark.read.schema("root string").parquet(f"{directory}/blocks").first()
    )
    metadata = {"root": first_block and first_block.root, "fields": list(fields)}
    (StoragePath(spark, directory) / _MANIFEST_FILE).create_text(json.dumps(metadata))
    return Manifest(spark, directory)


def compute_edited_leaves(
    documents: DataFrame,
    changes: Mapping[str, Column],
    fields: Sequence[str] = DEFAULT_HASH_FIELDS,
) -> DataFrame:
    """Return each row's ``leaf`` and its ``new_leaf`` after applying ``changes`` to its fields."""
    original = {name: col(quoted(name)) for name in fields}
    edited = (changes.get(name, value) for name, value in original.items())
    return documents.select(_hash_fields(original.values()), _hash_fields(edited)).toDF(
        "leaf", "new_leaf"
    )


def build_proof_report(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Summarize each row's inclusion proof and report whether it verifies after ``edits``."""
    proof = proof_digest(col("path")).alias("proof_sha256")
    versions = build_manifest(documents).versions(edits)
    return versions.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def proof_digest(path: Column) -> Column:
    """Return the SHA-256 of a Merkle path's siblings, taken level by level from left to right."""
    siblings = transform(path, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


def get_copied_nodes(versions: DataFrame) -> DataFrame:
    """Return the nodes that edited versions add to the tree, as ``folded_root, digest, children``.

    One child of each node is specific to the version; the others are shared with the manifest.
    """
    steps = versions.filter("NOT verified").selectExpr(
        "folded_root", "copies", "posexplode(path) AS (height, step)"
    )
    children = (
        "regexp_extract_all(step.left || copies[height] || step.right, '.{64}', 0)"
    )
    return steps.selectExpr(
        "folded_root", "copies[height + 1] AS digest", f"{children} children"
    )


def _hash_fields(fields: Iterable[Column]) -> Column:
    """Hash the values, length-prefixing each so that different rows never serialize identically."""
    values = (field.cast("string") for field in fields)
    prefixed = (concat(octet_length(value), lit(":"), value) for value in values)
    return sha2(concat(*(coalesce(value, lit("-")) for value in prefixed)), 256)


def _build_leaves(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    leaf = _hash_fields(col(quoted(name)) for name in fields).alias("leaf")
    return documents.select("doc_id", col("source").cast("string"), leaf)


def _assign_leaf_positions(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Add each leaf's ``position`` and its source's ``tree`` and ``size``; count the sources."""
    # The unique tiebreaker lets the sort split duplicate rows across range partitions.
    with_serial = materialize(
        leaves.withColumn("serial", monotonically_increasing_id())
    )
    numbered = add_row_numbers(
        with_serial, ["source", "doc_id", "leaf", "serial"], "number"
    )
    numbered = numbered.withColumn("origin", struct("source"))
    spans = numbered.groupBy("origin").agg(F.min("number"), count("*"))
    spans, num_sources = materialize_with_metric(
        spans.toDF("origin", "first", "size"), count("*")
    )
    positioned = lookup_join(
        numbered, add_row_numbers(spans, ["first"], "rank"), "origin"
    ).selectExpr(
        "doc_id",
        "source",
        "leaf",
        "rank - 1 AS tree",
        "size",
        "number - first AS position",
    )
    return positioned, num_sources
