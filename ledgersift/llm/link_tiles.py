"""Verify MinHash LSH candidates in tiles, without materializing candidate pairs.

Each text that shares a bucket is assigned to a *home* group, keyed by the minimum node id across
its buckets, and is replicated as a *visitor* to the lower-keyed homes of the other texts in those
buckets. Each candidate pair is therefore compared exactly once, however many bands it shares. A
home's own texts (*residents*) are partitioned into *cells* and each cell's visitors into *shifts*.
One cell and one shift form a *tile* of bounded size, which emits one row per text. Bucket sizes
are not capped.

For a large home, a *core* is extracted first: the texts within half the maximum distance of a
consensus n-gram set. Jaccard distance is a metric, so these texts are all linked to each other and
need no pairwise comparison. A core therefore takes linear work regardless of its size. It is
compared only with the remaining texts of its home and with the texts of neighbouring homes.

When only the connected components are needed, texts that are already connected need no comparison
either. Large buckets are then pre-clustered in random cells, and each large component that results
is used as a core.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgersift.llm.frames import valid_utf8_text
from ledgersift.llm.minhash import (
    LshBanding,
    compute_consensus_overlaps,
    compute_pairwise_overlaps,
)
from ledgersift.llm.shards import BlockStore
from ledgersift.operators.graph import connected_components
from ledgersift.operators.joins import lookup_join, semi_join
from ledgersift.operators.rows import top_n_per_key
from ledgersift.runtime import materialize, materialize_with_metric

_LINKS_SCHEMA = "node long, root long, links long"
_CONSENSUS_VOTERS = 9
_CONTRACTION_ROUNDS = 2
_MAX_EDGES_PER_TASK = 100_000
_TILE_SIDE_BYTES = 8 << 20
# Past _USUAL_PARTS partitions, a group's partitions grow instead, up to _MAX_GROWTH times in size.
_USUAL_PARTS, _MAX_GROWTH = 16, 6
_IS_OVERSIZED_SQL = f"parts >= {_USUAL_PARTS} AND NOT home.core"


@dataclass(frozen=True)
class SimilarityConfig:
    """Link texts whose Jaccard similarity on ``width``-word n-grams is at least ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs with higher probability. A tile usually holds up to ``tile_side`` residents and the same
    number of visitors.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 256
    tile_side: int = 128

    @property
    def banding(self) -> LshBanding:
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)

    @property
    def bar(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


@dataclass(frozen=True)
class NodePlacement:
    """Each node's home and cell (``residents``), plus links that need no verification (``known``).

    ``sprawling`` is true if any non-core home is oversized, meaning it has so many cells that each
    of its texts would be replicated to a large number of tiles.
    """

    residents: DataFrame
    known: DataFrame
    sprawling: bool


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return ``node, bucket`` rows of multi-node buckets, with the minimum node as ``least``."""
    buckets = entries.groupBy("bucket").agg(F.min("node"), F.count("*"))
    shared = buckets.toDF("bucket", "least", "size").filter("size > 1").drop("size")
    return materialize(
        lookup_join(entries.select("node", "bucket"), shared, "bucket", "inner")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s ``component``, contracting the graph until it fits in one task."""
    return connected_components(edges, finish_at=_MAX_EDGES_PER_TASK)


@dataclass(frozen=True)
class LinkFinder:
    """Find verified similarity links between texts that share an LSH bucket.

    ``texts`` holds the ``copies, bytes`` of each ``node``, which is a row address in ``store``.
    ``members`` is the output of :func:`find_shared_buckets` for those nodes.
    """

    store: BlockStore
    texts: DataFrame
    members: DataFrame
    similarity: SimilarityConfig

    def links(self, placement: NodePlacement) -> DataFrame:
        """Return ``node, root, links`` rows: a partial link count and a connected root node."""
        verified = self._in_tiles(
            self._stops(placement.residents), _find_links_in_tile, _LINKS_SCHEMA
        )
        return materialize(verified.union(placement.known))

    def for_counts(self) -> NodePlacement:
        """Build a placement in which every link is counted exactly once."""
        homes = self._dealt(self._homes(), "cell", ["least"])[0]
        homes, max_parts = materialize_with_metric(homes, F.max("parts"))
        cores = (
            self._cores(homes.filter("parts > 1"))
            if (max_parts or 0) > 1
            else homes.limit(0)
        )
        flagged = homes.join(cores.selectExpr("node", "true AS core"), "node", "left")
        residents, has_oversized = self._residents(
            flagged.drop("parts"), "least", "core IS NOT NULL"
        )
        core_links = residents.filter("home.core").selectExpr(
            "node", "root", "total - copies"
        )
        return NodePlacement(residents, core_links, has_oversized)

    def for_classes(self) -> NodePlacement:
        """Build a placement with the same components as :meth:`for_counts`, but inexact counts.

        ``links`` only indicates whether a node has any links. A large bucket whose texts are each
        linked to some of the others takes linear work.
        """
        hot_members, hot_count = materialize_with_metric(
            self._crowded(self.members, "bucket"), F.count("*")
        )
        known_links = hot_members.selectExpr(
            "node", "node AS root", "0L AS links"
        ).limit(0)
        if hot_count:
            components = materialize(
                find_connected_components(self._mingled(hot_members))
            )
            known_links = components.selectExpr(
                "node", "component AS root", "1L AS links"
            )
        flagged = self._homes().join(self._crowded(known_links, "root"), "node", "left")
        # Negative keys sort cores below all other homes, so they are never replicated to them.
        keyed = flagged.selectExpr(
            "node", "copies", "bytes", "coalesce(-1 - root, least) AS name"
        )
        residents, has_oversized = self._residents(keyed, "name", "name < 0")
        return NodePlacement(residents, known_links, has_oversized)

    def crowds(self, placement: NodePlacement) -> DataFrame:
        """Return each ``node`` transitively connected to an oversized home by shared buckets.

        Comparisons only follow shared buckets, so these nodes are never compared with any node
        outside the result.
        """
        seeds = placement.residents.filter(_IS_OVERSIZED_SQL)
        edges = self.members.filter("node <> least").selectExpr(
            "node AS a", "least AS b"
        )
        components = materialize(find_connected_components(edges.distinct()))
        oversized = semi_join(
            components, semi_join(components, seeds, "node"), "component"
        )
        return materialize(oversized.select("node"))

    def bodies(self, nodes: DataFrame) -> DataFrame:
        """Fetch the ``text`` of each ``node`` from the store."""
        fetched = self.store.picked(nodes.withColumnRenamed("node", "place"))
        return fetched.select("place", valid_utf8_text("row.text")).toDF("node", "text")

    def _homes(self) -> DataFrame:
        homes = self.members.groupBy("node").agg(F.min("least").alias("least"))
        return homes.join(self.texts.select("node", "copies", "bytes"), "node")

    def _residents(
        self, nodes: DataFrame, key_col: str, is_core_sql: str
    ) -> tuple[DataFrame, bool]:
        """Assign nodes to cells and add each home's ``root`` and ``total``.

        Also returns whether any home is oversized.
        """
        with_home = nodes.withColumn(
            "home", expr(f"struct({key_col} AS least, {is_core_sql} AS core)")
        )
        aggregates = F.min("node").alias("root"), F.sum("copies").alias("total")
        partitioned, _ = self._dealt(with_home, "cell", ["home"], *aggregates)
        return materialize_with_metric(
            partitioned, expr(f"count_if({_IS_OVERSIZED_SQL}) > 0")
        )

    def _crowded(self, df: DataFrame, key: str) -> DataFrame:
        """Filter to rows with a hot key, one that has more rows than fit in a cell."""
        hot_keys = (
            df.groupBy(key).count().filter(col("count") > self.similarity.tile_side)
        )
        return lookup_join(df, hot_keys, key, "left_semi")

    def _mingled(self, hot_members: DataFrame) -> DataFrame:
        """Return verified edges ``a, b`` found by comparing texts within random cells.

        In each round, a text is assigned to one cell of one of its buckets.
        """
        rounds = hot_members.withColumn(
            "turn", explode(sequence(lit(1), lit(_CONTRACTION_ROUNDS)))
        )
        chosen_buckets = rounds.groupBy("node", "turn").agg(
            expr("min(xxhash64(turn, bucket)) AS party")
        )
        with_bytes = chosen_buckets.join(self.texts.select("node", "bytes"), "node")
        cell = "pmod(xxhash64(party, node), parts) AS cell"
        tile = f"struct(party, false AS core, {cell}, 0 AS shift) AS tile"
        partitioned, _ = self._dealt(with_bytes, "cell", ["party"])
        assignments = partitioned.selectExpr("node", tile, "false AS visitor")
        links = self._in_tiles(assignments, _find_links_in_tile, _LINKS_SCHEMA).filter(
            "node <> root"
        )
        return materialize(links.selectExpr("node AS a", "root AS b"))

    def _dealt(
        self, df: DataFrame, output_col: str, group_cols: list[str], *aggregates: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Hash each group's nodes into partitions of bounded size, numbered in ``output_col``.

        Returns the rows joined with their group's partition count (``parts``) and ``aggregates``,
        and those per-group statistics as a separate DataFrame.
        """
        side = self.similarity.tile_side
        count = F.count("*")
        part_size = least(
            greatest(count / _USUAL_PARTS, lit(side)), lit(side * _MAX_GROWTH)
        )
        num_parts = ceil(greatest(count / part_size, F.sum("bytes") / _TILE_SIDE_BYTES))
        group_stats = df.groupBy(group_cols).agg(num_parts.alias("parts"), *aggregates)
        part_id = pmod(xxhash64(lit(output_col), "node"), col("parts"))
        return (
            lookup_join(df, group_stats, group_cols).withColumn(output_col, part_id),
            group_stats,
        )

    def _cores(self, large_homes: DataFrame) -> DataFrame:
        """Return the core nodes of each home.

        The same sample of voters is replicated to every cell of a home, so all cells compute the
        same consensus.
        """
        order = [xxhash64("node"), "node"]
        voters = top_n_per_key(large_homes, ["least"], order, _CONSENSUS_VOTERS, "rank")
        replicated_voters = voters.withColumn(
            "cell", expr("explode(sequence(0, parts - 1))")
        )
        tile_cols = "node", "struct(least, cell) AS tile"
        residents = large_homes.selectExpr(*tile_cols, "false AS visitor")
        assignments = residents.union(replicated_voters.selectExpr(*tile_cols, "true"))
        return materialize(
            self._in_tiles(assignments, _find_core_nodes_in_tile, "node long")
        )

    def _stops(self, residents: DataFrame) -> DataFrame:
        """Assign nodes to tiles.

        Each cell's visitors are partitioned by ``shift``, and the cell's residents are replicated
        to every one of those partitions.
        """
        placed_members = self.members.select("node", "bucket").join(residents, "node")
        bucket_homes = collect_set(struct("home", "parts")).alias("hosts")
        target_cells = (
            lookup_join(
                placed_members,
                placed_members.groupBy("bucket").agg(bucket_homes),
                "bucket",
                "inner",
            )
            .select("node", "bytes", "home", "cell", explode("hosts").alias("host"))
            .filter(
                "host.home < home OR (host.home = home AND cell > 0 AND NOT home.core)"
            )
            .selectExpr(
                "node",
                "bytes",
                "host.home",
                "if(host.home = home, cell, host.parts) AS n",
            )
            .distinct()
            .selectExpr("node", "bytes", "home", "explode(sequence(0, n - 1)) AS cell")
        )
        visitors, shift_counts = self._dealt(target_cells, "shift", ["home", "cell"])
        replicated_residents = (
            lookup_join(residents.drop("parts"), shift_counts, ["home", "cell"])
            .filter("parts IS NOT NULL OR NOT home.core")
            .withColumn("shift", expr("explode(sequence(0, coalesce(parts, 1) - 1))"))
        )
        tile_cols = "node", "struct(home.least, home.core, cell, shift) AS tile"
        return replicated_residents.selectExpr(*tile_cols, "false AS visitor").union(
            visitors.selectExpr(*tile_cols, "true")
        )

    def _in_tiles(
        self, assignments: DataFrame, tile_fn: Callable, schema: str
    ) -> DataFrame:
        """Shuffle each ``node``'s text to its assigned tiles and apply ``tile_fn`` to each tile."""
        similarity = self.similarity

        def process_tile(tile: pa.Table) -> pa.Table:
            return tile_fn(tile.sort_by("node").combine_chunks(), similarity)

        tile_list = collect_list(struct("tile", "visitor")).alias("stops")
        copies = self.texts.select("node", "copies")
        node_tiles = materialize(
            assignments.groupBy("node").agg(tile_list).join(copies, "node")
        )
        with_text = self.bodies(node_tiles).join(node_tiles, "node")
        tile_rows = with_text.select("node", "copies", "text", inline("stops"))
        return tile_rows.groupBy("tile").applyInArrow(process_tile, schema)


def _meets_threshold(
    threshold: Fraction, intersection: np.ndarray, union: np.ndarray
) -> np.ndarray:
    return intersection * threshold.denominator >= union * threshold.numerator


def _find_core_nodes_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    is_voter = tile["visitor"].to_numpy()
    overlaps = compute_consensus_overlaps(
        tile["text"].chunk(0), similarity.width, is_voter
    )
    return tile.select(["node"]).filter(
        _meets_threshold((1 + similarity.bar) / 2, *overlaps) & ~is_voter
    )


def _find_links_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    is_visitor = tile["visitor"].to_numpy()
    key = tile["tile"][0].as_py()
    pair_mask = is_visitor[:, None] != is_visitor
    if key["shift"] == 0 and not key["core"]:
        pair_mask |= ~(is_visitor[:, None] | is_visitor)
    adjacency = pair_mask & _meets_threshold(
        similarity.bar,
        *compute_pairwise_overlaps(tile["text"].chunk(0), similarity.width),
    )
    np.fill_diagonal(adjacency, False)

    nodes = tile["node"].to_numpy()
    link_counts = adjacency @ tile["copies"].to_numpy()
    result = pa.table(
        {
            "node": nodes,
            "root": nodes[_propagate_min_labels(adjacency)],
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def _propagate_min_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
