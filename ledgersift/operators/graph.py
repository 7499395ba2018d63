"""Hierarchy traversal and connected components for graphs of any depth.

Each iteration is materialized to shared scratch storage to truncate lineage and survive executor
loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from ledgersift.operators.joins import lookup_join, tiled_join
from ledgersift.operators.rows import union_all
from ledgersift.runtime import materialize, materialize_with_metric

_DOUBLINGS_BEFORE_JUMPING = 5
# Most rows are near the roots, so deeper passes can cover more levels between checkpoints.
_CHECKPOINT_DEPTHS = 0, 4, 16, 2**_DOUBLINGS_BEFORE_JUMPING
# Spark estimates edge size from the compressed files, so it would broadcast millions of edges, and
# every task would join them once per level of a pass. Above this limit, edges are shuffled instead.
_MAX_BROADCAST_EDGES = 100_000


def find_descendants(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each root and all of its descendants as ``root_id, node_id, depth``.

    ``nodes`` has a unique ``node_id`` and a ``parent_id``; ``roots`` has a unique ``node_id``.
    Depth is unlimited and cycles are allowed.

    The traversal is breadth-first from the roots and materializes only result rows. A node has one
    ancestor at each distance, so it appears at most once per level and no join can explode the row
    count. Beyond 32 levels, the traversal switches to pointer jumping with doubling jump lengths.
    """
    edges = nodes.selectExpr("parent_id AS node_id", "node_id AS end").dropna()
    if edges.count() > _MAX_BROADCAST_EDGES:
        edges = edges.hint("merge")
    frontier = roots.selectExpr("node_id AS root_id", "node_id", "0 AS depth")
    results = []
    for start, stop in pairwise(_CHECKPOINT_DEPTHS):
        descendants = _expand_frontier(frontier, edges, start, stop)
        new_paths = descendants if results else descendants.union(frontier)
        materialized, max_depth = materialize_with_metric(new_paths, F.max("depth"))
        results.append(materialized)
        if max_depth != stop:
            return union_all(results)
        frontier = materialized.filter(col("depth") == max_depth)
    return _extend_by_pointer_jumping(union_all(results), edges)


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, start: int, stop: int
) -> DataFrame:
    """Return the descendants of a ``frontier`` at depth ``start``, down to depth ``stop``.

    Each step carries existing rows over through self-loops and expands the deepest rows to their
    children. This takes one join per level, whereas a union of the levels would recompute all
    earlier joins for each level.
    """
    transitions = edges.selectExpr(
        "stack(2, node_id, 1, end, 0) AS (origin, step)", "end"
    )
    visited = frontier
    for depth in range(start, stop):
        # A downward traversal can only enter a cycle that passes through its own root.
        step_condition = (
            f"if(step = 0, depth > {start}, depth = {depth} AND end <> root_id)"
        )
        joined = visited.join(
            transitions, expr(f"origin = node_id AND {step_condition}")
        )
        visited = joined.selectExpr(
            "root_id", "end AS node_id", "depth + step AS depth"
        )
    return visited


def _extend_by_pointer_jumping(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend all paths by jumps of doubling length until no deeper descendants remain."""

    def double_jumps(jumps: DataFrame) -> DataFrame:
        joined = lookup_join(jumps, jumps.toDF("start", "node_id"), "node_id", "inner")
        return joined.selectExpr("start AS node_id", "end")

    jumps = edges
    for _ in range(_DOUBLINGS_BEFORE_JUMPING - 1):
        jumps = double_jumps(jumps)
    jump_length = max_depth = 2**_DOUBLINGS_BEFORE_JUMPING
    while max_depth == jump_length:
        jumps = materialize(double_jumps(jumps))
        extended = tiled_join(paths, jumps, "node_id", "root_id", "end")
        all_paths = paths.union(
            extended.selectExpr("root_id", "end", f"depth + {jump_length}")
        )
        # A node can only be reached twice through a cycle; keep the shortest path.
        shortest = all_paths.groupBy("root_id", "node_id").agg(
            F.min("depth").alias("depth")
        )
        paths, max_depth = materialize_with_metric(shortest, F.max("depth"))
        jump_length *= 2
    return paths


def connected_components(edges: DataFrame, finish_at: int = 0) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into
    the neighbour with the smallest hash, which shrinks the graph by a constant factor per iteration
    regardless of its shape. High-degree nodes cause no skew, as the choice uses partial aggregation.

    Each iteration needs the same number of tasks, plans and broadcasts however few edges remain,
    and the driver tracks all of them. Once at most ``finish_at`` edges remain, a single Python task
    replaces the remaining iterations.
    """
    mappings = []
    for seed in count():
        neighbors = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        candidates = neighbors.select(
            "node", explode(array("node", "other")).alias("other")
        )
        priority = struct(xxhash64(lit(seed), "other"), "other")
        mapping = materialize(
            candidates.groupBy("node").agg(F.min(priority).other.alias("component"))
        )
        mappings.append(mapping)
        edges, edge_count = materialize_with_metric(
            _contract_edges(edges, mapping), F.count("*")
        )
        if edge_count <= finish_at:
            break
    if edge_count:
        mappings.append(materialize(_union_find_components(edges)))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("component", "final"), "component")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a small graph with the smallest node of its ``component`` by union-find."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_table = pa.Table.from_batches(batches)
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for endpoints in zip(edge_table["a"].to_pylist(), edge_table["b"].to_pylist()):
            low, high = sorted(map(find_root, endpoints))
            parents[high] = low
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, list(map(find_root, nodes))], schema=edge_table.schema
        )

    return (
        edges.coalesce(1).mapInArrow(union_find, edges.schema).toDF("node", "component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    cross_edges = remapped.filter("new_a <> new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
