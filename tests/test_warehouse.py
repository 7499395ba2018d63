from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgersift.sources.folders import JSON_RECORDS, StorageFormat
from ledgersift.sources.schemas import SchemaMismatchError
from ledgersift.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    read_column_without_spark,
    reopen_warehouse,
    rows,
    stop_at_rename,
)

PARITY_PARTITIONED_STORAGE = StorageFormat(partition_by="odd")


@pytest.fixture
def numbers(spark):
    return lambda *bounds: spark.range(*bounds).selectExpr("'0' || id % 2 AS odd", "id")


def collect_ids(df) -> list[int]:
    return [row_id for (row_id,) in rows(df, "id")]


def test_append_creates_and_extends_table_and_replace_overwrites_it(warehouse, numbers):
    with pytest.raises(LookupError):
        warehouse.read("t")
    for batch_df in (numbers(2), numbers(0), numbers(2, 3)):
        with warehouse.publish() as transaction:
            transaction.append("t", batch_df, PARITY_PARTITIONED_STORAGE)
    assert rows(reopen_warehouse(warehouse).read("t")) == [
        ("00", 0),
        ("00", 2),
        ("01", 1),
    ]
    with warehouse.publish() as transaction:
        load = transaction.replace("t", numbers(7, 9), highest=F.max("id"))
    assert (load.count, load.measures["highest"], collect_ids(warehouse.read("t"))) == (
        2,
        8,
        [7, 8],
    )


def test_publish_is_atomic(warehouse, numbers):
    with warehouse.publish() as transaction:
        transaction.replace("old", numbers(1))
    with pytest.raises(SimulatedCrash), warehouse.publish() as transaction:
        transaction.replace("old", numbers(5))
        transaction.append("new", numbers(5))
        transaction.finish("step")
        raise SimulatedCrash
    for view in (warehouse, reopen_warehouse(warehouse)):
        assert (
            collect_ids(view.read("old")),
            view.has("new"),
            view.finished("step"),
        ) == ([0], False, None)


@pytest.mark.parametrize("renames_done", range(3))
def test_publish_recovers_from_crash_after_commit_marker(
    warehouse, numbers, renames_done
):
    def publish(*bounds):
        with warehouse.publish() as transaction:
            transaction.replace("state", numbers(*bounds))
            transaction.append("log", numbers(*bounds))

    publish(2)
    with pytest.raises(SimulatedCrash), stop_at_rename(renames_done):
        publish(2, 3)
    with pytest.raises(RuntimeError, match="interrupted"):
        Warehouse(warehouse.spark, warehouse.root, read_only=True).read("state")
    for _ in range(2):
        table_dirs = map(reopen_warehouse(warehouse).folder, ("state", "log"))
        assert [
            read_column_without_spark(table_dir, "id") for table_dir in table_dirs
        ] == [[2], [0, 1, 2]]


def test_replaced_rows_are_archived_and_table_is_readable_without_archive(
    warehouse, numbers, tmp_path
):
    for batch_df in (numbers(4), numbers(5, 6)):
        with warehouse.publish() as transaction:
            transaction.replace_partitions("t", batch_df, PARITY_PARTITIONED_STORAGE)
    archive_dir = Path(warehouse.root, "_superseded").rename(tmp_path / "vault")
    assert read_column_without_spark(archive_dir, "id") == [1, 3]
    assert read_column_without_spark(reopen_warehouse(warehouse).folder("t"), "id") == [
        0,
        2,
        5,
    ]


def test_partitioned_table_can_be_overwritten_with_empty_dataframe(warehouse, numbers):
    for batch_df in (numbers(0), numbers(4), numbers(0)):
        with warehouse.publish() as transaction:
            load = transaction.replace("t", batch_df, PARITY_PARTITIONED_STORAGE)
        assert (
            collect_ids(load.rows)
            == collect_ids(reopen_warehouse(warehouse).read("t"))
            == collect_ids(batch_df)
        )


def test_seed_data_is_read_but_never_copied(spark, tmp_path, numbers):
    warehouse = Warehouse(spark, tmp_path, {"t": lambda: numbers(2)})
    with warehouse.publish() as transaction:
        transaction.append("t", numbers(10, 12))
    with warehouse.publish() as transaction:
        transaction.rewrite("t", warehouse.published("t").filter("odd = '00'"))
    assert (
        collect_ids(warehouse.read("t")),
        collect_ids(warehouse.published("t")),
    ) == ([0, 1, 10], [10])
    with warehouse.publish() as transaction:
        transaction.replace("t", numbers(5, 6))
    assert collect_ids(warehouse.read("t")) == [5]


def test_append_rejects_schema_changes(warehouse, numbers):
    with pytest.raises(
        SchemaMismatchError, match="extra"
    ), warehouse.publish() as transaction:
        transaction.append("t", numbers(1))
        transaction.append("t", numbers(1).withColumn("extra", lit(1)))


def test_json_records_include_null_fields(spark, warehouse):
    with warehouse.publish() as transaction:
        transaction.replace(
            "t", spark.sql("SELECT 1 AS a, string(NULL) AS b"), JSON_RECORDS
        )
    (file,) = Path(warehouse.folder("t")).rglob("*.json")
    assert file.read_text() == '{"a":1,"b":null}\n'
