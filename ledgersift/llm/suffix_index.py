"""An incremental suffix array index using the logarithmic method (Bentley and Saxe 1980).

Each new batch gets its own sparse suffix array. The array is merge-joined with the existing levels
to record every suffix that shares its prefix with another, and then becomes the newest level.
Levels of similar size are compacted, so their number grows only logarithmically.

All arrays are partitioned into the same sorted shards. Only the new batch's array is shuffled;
scans and merges run shard by shard, and texts stay in the blocks they were first written to. When
the index outgrows its shards, all levels are compacted into one with four times as many shards.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, count_if, inline, lead, row_number, struct

from ledgersift.filesystem import StoragePath
from ledgersift.llm.frames import text_or_empty
from ledgersift.llm.shards import read_shards, stored_order, write_shards
from ledgersift.llm.suffixes import (
    INDEXED,
    MATCHED,
    SUFFIX_SCHEMA,
    MatchRule,
    sample_suffixes,
)
from ledgersift.llm.tuples import map_tuples
from ledgersift.llm.words import chunk_by_weight, get_text_buffers
from ledgersift.operators.rows import create_literal_df, union_all
from ledgersift.runtime import create_scratch_dir
from ledgersift.sources.folders import StorageFormat

_TEXT_SCHEMA = "block long, row int, doc_id long, text binary"
# A block ID packs the batch number, the writing task's partition ID and a per-task counter.
_BATCH_SHIFT, _TASK_SHIFT = 44, 20
_ROW_BYTES = 100
_MERGE_RATIO = 1.5
_COMPRESSED_STORAGE = StorageFormat(options={"compression": "zstd"})


class SuffixIndex:
    """A suffix index in ``folder``, opened as of its last successful :meth:`add` or created empty.

    ``rule`` and ``shards`` apply only to a new index. A block holds up to ``block_bytes`` of text,
    or a single longer text, and an array shard holds at most about ``shard_suffixes`` suffixes.
    ``batches`` lists the stored batch names, and ``levels`` each level's name and size, oldest first.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: MatchRule = MatchRule(),
        shards: int | None = None,
        block_bytes: int = 8 << 20,
        shard_suffixes: int = 4_000_000,
    ):
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._block_bytes = block_bytes
        self._shard_suffixes = shard_suffixes
        shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        state = {
            "rule": asdict(rule),
            "shards": [shards, shards],
            "batches": [],
            "levels": [],
        }
        if state_files := [
            name for name in self._folder.names() if name.endswith(".json")
        ]:
            state = json.loads((self._folder / max(state_files)).read_text())
        self._adopt(state)

    def add(self, documents: DataFrame) -> None:
        """Index a batch of ``doc_id, text`` rows. On failure, the index is left unchanged."""
        batch = f"batch-{uuid.uuid4().hex}"
        blocks = self._in_blocks(documents)
        write_shards(blocks, self._path(batch, "texts"), "block", self.text_shards)
        texts = self._texts(batch).select("block", "row", "text")
        sampled = _COMPRESSED_STORAGE.write(
            map_tuples(
                texts,
                partial(sample_suffixes, rule=self.rule),
                f"use int, {SUFFIX_SCHEMA}",
            ),
            f"{create_scratch_dir(self._spark, 'suffixes')}/data",
            size=count_if(col("use") == INDEXED),
        )
        indexed, matched = (
            sampled.rows.filter(f"use = {tag}").drop("use")
            for tag in (INDEXED, MATCHED)
        )

        num_suffixes, shards = sampled.measures["size"], self.array_shards
        while (
            num_suffixes + sum(level_size for _, level_size in self.levels)
            > shards * self._shard_suffixes
        ):
            shards *= 4
        levels = self._merged(shards)
        self._write_array(
            _mark_prefix_runs(indexed.repartition(shards, "prefix")), batch, shards
        )
        with stored_order(self._spark):
            level_arrays = [self._array(shards, name) for name, _ in levels]
            matches = matched.union(
                merge_scan(self._array(shards, batch), level_arrays)
            )
            matches.write.parquet(self._path(batch, "matches"), compression="zstd")
        self._save([*self.batches, batch], [*levels, (batch, num_suffixes)], shards)

    def texts(self, since: int = 0) -> DataFrame:
        """Return ``block, row, doc_id, text`` from batch ``since`` onward, sharded by block."""
        return self._texts(*self.batches[since:])

    def matches(self, since: int = 0) -> DataFrame:
        """Return the old and new suffixes matched while adding batch ``since`` or later ones."""
        paths = [self._path(batch, "matches") for batch in self.batches[since:]]
        return self._spark.read.schema(SUFFIX_SCHEMA).parquet(*paths)

    def _in_blocks(self, documents: DataFrame) -> DataFrame:
        """Group adjacent rows into blocks, so they can be stored by block without a shuffle."""
        base_id = len(self.batches) << _BATCH_SHIFT
        max_bytes = self._block_bytes

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ids = count(
                base_id + (TaskContext.get().partitionId() << _TASK_SHIFT)
            )
            for batch in batches:
                for chunk in chunk_by_weight(
                    np.diff(get_text_buffers(batch["text"])[1]) + _ROW_BYTES, max_bytes
                ):
                    rows = np.arange(chunk.stop - chunk.start, dtype=np.int32)
                    columns = [
                        np.full(len(rows), next(block_ids)),
                        rows,
                        *batch[chunk].columns,
                    ]
                    yield pa.record_batch(columns, ["block", "row", "doc_id", "text"])

        text = text_or_empty().cast("binary").alias("text")
        return documents.select(col("doc_id").cast("long"), text).mapInArrow(
            assign_blocks, _TEXT_SCHEMA
        )

    def _merged(self, shards: int) -> list[tuple[str, int]]:
        """Compact the newest levels until the preceding level is well above their combined size.

        Suffixes with equal prefixes are already recorded as matches, so they are deduplicated to
        one per prefix. Changing the shard count compacts all levels.
        """
        older = self.levels[:-1]
        to_merge = self.levels[-1:]
        needs_reshard = shards != self.array_shards
        while older and (
            needs_reshard
            or older[-1][1] <= _MERGE_RATIO * sum(size for _, size in to_merge)
        ):
            to_merge.append(older.pop())
        if len(to_merge) < (1 if needs_reshard else 2):
            return self.levels
        level = f"level-{uuid.uuid4().hex}"
        suffixes = self._array(self.array_shards, *(name for name, _ in to_merge))
        deduplicated = suffixes.filter("leads").dropDuplicates(["prefix"])
        self._write_array(
            (
                deduplicated.repartition(shards, "prefix")
                if needs_reshard
                else deduplicated
            ),
            level,
            shards,
        )
        return [*older, (level, sum(size for _, size in to_merge))]

    def _save(
        self, batches: list[str], levels: list[tuple[str, int]], array_shards: int
    ) -> None:
        shards = self.text_shards, array_shards
        state = dict(
            rule=asdict(self.rule), shards=shards, batches=batches, levels=levels
        )
        (self._folder / f"state-{len(batches):08}.json").create_text(json.dumps(state))
        self._adopt(state)

    def _adopt(self, state: dict) -> None:
        self.rule = MatchRule(**state["rule"])
        self.text_shards, self.array_shards = state["shards"]
        self.batches: list[str] = state["batches"]
        self.levels: list[tuple[str, int]] = [tuple(level) for level in state["levels"]]

    def _path(self, name: str, subdir: str) -> str:
        return f"{self._folder.uri}/{name}/{subdir}"

    def _texts(self, *batches: str) -> DataFrame:
        if not batches:
            return create_literal_df(self._spark, [], _TEXT_SCHEMA)
        pattern = self._path("{" + ",".join(batches) + "}", "texts")
        return read_shards(
            self._spark, pattern, _TEXT_SCHEMA, "block", self.text_shards
        )

    def _array(self, shards: int, *names: str) -> DataFrame:
        pattern = self._path("{" + ",".join(names) + "}", "array")
        schema = f"{SUFFIX_SCHEMA}, leads boolean, twinned boolean"
        return read_shards(self._spark, pattern, schema, "prefix", shards)

    def _write_array(self, suffixes: DataFrame, name: str, shards: int) -> None:
        write_shards(suffixes, self._path(name, "array"), "prefix", shards)


def merge_scan(batch: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the batch's suffixes that have a duplicate prefix, plus their matches in ``levels``.

    Both sides of each join are read in their stored sort order. Only the first suffix of each
    prefix is joined, so a frequent prefix produces just one pair per level.
    """
    suffix = struct(*batch.drop("leads", "twinned").columns)
    new = batch.filter("leads").select("prefix", suffix.alias("new"))
    matches = [batch.filter("twinned").drop("leads", "twinned")]
    for level in levels:
        old = level.filter("leads").select("prefix", suffix.alias("old"))
        matches.append(
            new.join(old.hint("merge"), "prefix").select(inline(array("new", "old")))
        )
    return union_all(matches)


def _mark_prefix_runs(suffixes: DataFrame) -> DataFrame:
    """Flag the first suffix of each prefix (``leads``) and duplicate prefixes (``twinned``)."""
    window = Window.partitionBy("prefix").orderBy("block", "row", "position")
    is_first = row_number().over(window) == 1
    has_next = lead("block").over(window).isNotNull()
    return suffixes.withColumns({"leads": is_first, "twinned": ~is_first | has_next})
