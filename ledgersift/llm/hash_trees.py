"""SHA-256 Merkle trees of any size with a fan-out of 16, stored as tables of aligned blocks.

A *block* is one row. It holds the ``levels`` of the subtree over 256 consecutive nodes, each as
concatenated hex digests, and that subtree's root, ``top``. These roots are the nodes of the next
*tier*. Row and task sizes are thus independent of tree size; ten billion leaves need five tiers.

A node's *proof path* has one step per level, holding its ``left`` and ``right`` siblings. All nodes
in a block share the path above that block, so it is stored once, in the block's ``spine`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    floor,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
)

from ledgersift.operators.rows import union_all
from ledgersift.runtime import materialize, materialize_with_metric

FAN_OUT, BLOCK_LEVELS = 16, 2
BLOCK_SIZE = FAN_OUT**BLOCK_LEVELS

_DIGEST_HEX_LENGTH = 64
# Id of the top tree, whose leaves are the roots of all other trees.
_TOP_TREE_ID = -1
_IS_LAST_TIER_SQL = f"size <= {BLOCK_SIZE}"


def build_merkle_forest(leaves: DataFrame, n_trees: int) -> DataFrame:
    """Build ``n_trees`` Merkle trees and a top tree over their roots; return the leaf-tier blocks.

    Each row of ``leaves`` has a ``digest``, its zero-based ``position``, its zero-based ``tree`` id
    and that tree's ``size``. Each output block has ``tree, block, levels, spine``, its own tree's
    root as ``subroot``, and the overall ``root``.
    """
    tiers = _build_tiers(leaves)
    subroots = union_all(tiers).filter(_IS_LAST_TIER_SQL)
    *top_tree_tiers, root_tier = _build_tiers(
        subroots.selectExpr(
            f"{_TOP_TREE_ID}L AS tree",
            f"{n_trees}L AS size",
            "tree AS position",
            "top AS digest",
        )
    )
    empty_path = array().cast("array<struct<left: string, right: string>>")
    top_tree_blocks = root_tier.select(
        "tree", "block", "levels", empty_path, "top", "top"
    )
    top_tree_blocks = top_tree_blocks.toDF(
        "tree", "block", "levels", "spine", "subroot", "root"
    )
    for tier in reversed(top_tree_tiers):
        top_tree_blocks = materialize(_attach_ancestor_paths(tier, top_tree_blocks))
    blocks = top_tree_blocks.limit(0)
    for tier in reversed(tiers):
        blocks = _attach_ancestor_paths(tier, blocks.union(top_tree_blocks))
    return blocks


def join_nodes_to_blocks(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each node (``tree, position``) to its block, adding in-block ``steps`` and ``spine``."""

    def build_proof_step(level: Column, height: Column) -> Column:
        index = floor(col("position") % BLOCK_SIZE / F.pow(FAN_OUT, height)).cast("int")
        child_index = index % FAN_OUT
        left = _slice_digests(level, index - child_index, child_index)
        right = _slice_digests(level, index + 1, FAN_OUT - 1 - child_index)
        return struct(
            left.cast("string").alias("left"), right.cast("string").alias("right")
        )

    keyed = nodes.withColumn("block", expr(f"position DIV {BLOCK_SIZE}"))
    # Force a sort-merge join: ``spine`` compresses so well that file size could trigger an
    # unsafe broadcast.
    joined = keyed.join(blocks.hint("merge"), ["tree", "block"])
    return joined.withColumn("steps", transform("levels", build_proof_step)).drop(
        "block", "levels"
    )


def recompute_ancestors(digests: Column, steps: Column) -> Column:
    """Append ancestor digests along ``steps``, hashing the last digest with each step's siblings."""

    def append_parent(acc: Column, step: Column) -> Column:
        children = concat(step["left"], element_at(acc, -1), step["right"])
        return array_append(acc, sha2(children, 256))

    return aggregate(steps, digests.cast("array<string>"), append_parent)


def _slice_digests(level: Column, start: Column, count: Column) -> Column:
    return substr(level, start * _DIGEST_HEX_LENGTH + 1, count * _DIGEST_HEX_LENGTH)


def _hash_parent_level(level: Column) -> Column:
    last_index = (length(level) / _DIGEST_HEX_LENGTH).cast("int") - 1
    group_starts = sequence(lit(0), last_index, lit(FAN_OUT))
    parents = transform(
        group_starts,
        lambda start: sha2(_slice_digests(level, start, lit(FAN_OUT)), 256),
    )
    return array_join(parents, "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Group nodes into blocks and hash their levels.

    A block gains a level as long as its *tree* has multiple nodes left, even if the block itself
    has only one.
    """
    sorted_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    level_cols = [f"level_{height}" for height in range(BLOCK_LEVELS + 1)]
    blocks = nodes.groupBy(
        "tree", "size", expr(f"position DIV {BLOCK_SIZE} AS block")
    ).agg(array_join(sorted_digests, "").cast("binary").alias(level_cols[0]))
    for child_col, parent_col in zip(level_cols, level_cols[1:]):
        blocks = blocks.withColumn(parent_col, _hash_parent_level(col(child_col)))
    height = sum(
        (col("size") > FAN_OUT**level).cast("int") for level in range(BLOCK_LEVELS)
    )
    levels = F.slice(array(*level_cols), 1, height)
    block_root = array(*level_cols)[height].cast("string")
    return blocks.select(
        "tree", "size", "block", levels.alias("levels"), block_root.alias("top")
    )


def _build_tiers(nodes: DataFrame) -> list[DataFrame]:
    """Return the materialized blocks of all trees, one DataFrame per tier, from the leaves up."""
    tiers = []
    while True:
        blocks, max_size = materialize_with_metric(_blocks(nodes), F.max("size"))
        tiers.append(blocks)
        if (max_size or 0) <= BLOCK_SIZE:
            return tiers
        nodes = blocks.filter(f"NOT {_IS_LAST_TIER_SQL}").selectExpr(
            "tree",
            f"(size - 1) DIV {BLOCK_SIZE} + 1 AS size",
            "block AS position",
            "top AS digest",
        )


def _attach_ancestor_paths(tier: DataFrame, parent_blocks: DataFrame) -> DataFrame:
    """Add ``spine`` to each block. Root blocks join to the top tree, others to the next tier."""
    block_roots = tier.selectExpr(
        f"struct(tree, block, levels, top, {_IS_LAST_TIER_SQL} AS last) AS own",
        f"if({_IS_LAST_TIER_SQL}, {_TOP_TREE_ID}, tree) AS tree",
        f"if({_IS_LAST_TIER_SQL}, tree, block) AS position",
    )
    return join_nodes_to_blocks(block_roots, parent_blocks).selectExpr(
        "own.tree",
        "own.block",
        "own.levels",
        "concat(steps, spine) AS spine",
        "if(own.last, own.top, subroot) AS subroot",
        "root",
    )
