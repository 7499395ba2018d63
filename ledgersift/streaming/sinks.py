"""Structured Streaming sinks that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgersift.operators.rows import create_literal_df
from ledgersift.sources.folders import PARQUET, StorageFormat
from ledgersift.sources.warehouse import Warehouse

_DAY_COLUMN = "day"
_READ_FAILURE_MARKER = "[FAILED_READ_FILE"


class UnreadableSourceError(OSError):
    """Raised when a stream fails to read its source, as opposed to failing to write its sink."""


def start(
    writer: DataStreamWriter, root: str, name: str, every: str | None
) -> StreamingQuery:
    """Start the query from its checkpoint.

    ``every`` is the trigger interval. Without it, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{root}/_bookmarks/{name}"
    )


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    date_col: str,
    handler: Callable[[DataFrame, list[date | None], int], None],
    warehouse: Warehouse,
    name: str,
    every: str | None,
) -> None:
    """Call ``handler`` with each micro-batch, its distinct ``date_col`` dates and its batch id.

    Each batch is materialized before the handler runs, so that read failures can be raised as
    :class:`UnreadableSourceError`. Other failures propagate unchanged. After a restart, the last
    batch may be replayed.
    """
    failures: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(
                batch_df.persist(), _collect_batch_dates(batch_df, date_col), batch_id
            )
        except Exception as error:
            failures.append(error)
            raise
        finally:
            batch_df.unpersist()

    try:
        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        await_termination(start(writer, warehouse.root, name, every))
    except StreamingQueryException as error:
        raise failures[0] if failures else error
    # Stopping a running stream can interrupt its last warehouse commit.
    warehouse.recover()


def _collect_batch_dates(batch_df: DataFrame, date_col: str) -> list[date | None]:
    try:
        return [
            row[0] for row in batch_df.select(to_date(date_col)).distinct().collect()
        ]
    except Exception as error:
        if _READ_FAILURE_MARKER in str(error):
            raise UnreadableSourceError(str(error)) from error
        raise


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table with one row per key, partitioned by the date of its first key column.

    A micro-batch reads and overwrites only the partitions it touches, regardless of table size.
    The batch id is committed with the data, so replaying a batch after a restart is idempotent.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    schema: StructType
    storage: StorageFormat = PARQUET

    def maintain(
        self,
        stream_df: DataFrame,
        date_col: str,
        every: str | None,
        compute_updates: Callable[
            [DataFrame, DataFrame], DataFrame
        ] = lambda batch_df, _: batch_df,
    ) -> DataFrame:
        """Upsert each micro-batch into the table, and return the table when the stream ends.

        ``compute_updates`` takes a batch and the existing rows of the partitions it touches, and
        returns the rows to upsert.
        """

        def upsert_batch(batch_df: DataFrame, days: list[date], batch_id: int) -> None:
            last_commit = self.warehouse.finished(self.name)
            if last_commit and last_commit["batch"] > batch_id:
                raise RuntimeError(
                    f"table {self.name} is ahead of its stream's bookmark"
                )
            if not days or last_commit == {"batch": batch_id}:
                return
            existing_df = self._rows(days)
            output_df = compute_updates(batch_df, existing_df)
            if last_commit:
                keys_match = [
                    col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in self.keys
                ]
                output_df = output_df.union(
                    existing_df.alias("old").join(
                        output_df.alias("new"), keys_match, "left_anti"
                    )
                )
            partitioned_df = output_df.withColumn(
                _DAY_COLUMN, to_date(self.keys[0])
            ).repartition(_DAY_COLUMN)
            with self.warehouse.publish() as publication:
                publication.replace_partitions(
                    self.name,
                    partitioned_df,
                    replace(self.storage, partition_by=_DAY_COLUMN),
                )
                publication.finish(self.name, batch=batch_id)

        for_each_batch(
            stream_df, date_col, upsert_batch, self.warehouse, self.name, every
        )
        return self._rows()

    def _rows(self, days: list[date] | None = None) -> DataFrame:
        if not self.warehouse.has(self.name):
            return create_literal_df(self.warehouse.spark, [], self.schema.toDDL())
        if days:
            return self.warehouse.read_days(self.name, days).drop(_DAY_COLUMN)
        return self.warehouse.read(self.name).drop(_DAY_COLUMN)


def maintain_aggregate(
    agg_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    keys: Sequence[str],
    every: str | None,
) -> DataFrame:
    """Upsert a streaming aggregate into table ``name``. The first key must be a date or timestamp.

    As with any stateful stream, the number of state stores is fixed by the session's shuffle
    partition count when the query first starts.
    """
    return DayPartitionedTable(warehouse, name, keys, agg_df.schema).maintain(
        agg_df, keys[0], every
    )
