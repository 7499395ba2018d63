"""Roll back a migration by deleting the customers it created and their dependent rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
)

from ledgersift.operators.joins import hot_keys, salted_lookup
from ledgersift.operators.rows import create_literal_df, union_all
from ledgersift.plans.migration import history
from ledgersift.plans.migration.context import ROLLED_BACK, Migration
from ledgersift.plans.migration.modules import get_row_counts
from ledgersift.runtime import concurrently, materialize, session_settings
from ledgersift.sources.warehouse import Publication, Warehouse

log = logging.getLogger(__name__)

# Maps each row of the rollback report to the tables it counts.
REPORTED_TABLES_BY_STEP = {
    "customers": ["customers"],
    "codes": ["products", "purposes"],
    "accounts": ["accounts"],
    "monthly_facts": ["monthly_facts"],
    "account_summaries": ["account_summaries"],
    "transactions": ["transactions"],
    "extensions": ["extensions"],
    "reviews": ["reviews"],
    "parties": ["parties"],
    "party_subtypes": ["party_subtypes"],
}
_REPORTED_TABLES = [
    table for tables in REPORTED_TABLES_BY_STEP.values() for table in tables
]
CUSTOMER_TABLES = [
    *_REPORTED_TABLES,
    "profiles",
    "customer_numbers",
    "expected_activity",
    "answers",
]
_HISTORY_TABLES = {family.table for family in history.HISTORY_FAMILIES}
# In these tables, the steps write new and existing customers to the same files.
_MIXED_TABLES = {"extensions", "answers", "reviews", "parties", "party_subtypes"}
# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_REPORT_SCHEMA = (
    "table_name string, rows_added bigint, rows_removed bigint, rows_kept bigint"
)


def roll_back(run: Migration) -> DataFrame:
    """Republish the target tables without the run's new customers and return row counts per table.

    Inserts and updates for existing customers are not reverted, and the run's own records are
    retained as an audit trail. Baseline rows cannot belong to a new customer, so pre-migration
    history is not rewritten. Only files that mix new and existing customers are shuffled; the
    others are copied or skipped entirely.
    """
    spark, target = run.tables.spark, run.target
    created = materialize(
        run.key_map.filter("action = 'INSERT'").select("customer_key").distinct()
    )
    published = {
        table: target.published(table) for table in CUSTOMER_TABLES if target.has(table)
    }
    prunable = {
        table: df for table, df in published.items() if table not in _MIXED_TABLES
    }
    retained_files = (
        _find_files_with_retained_rows(prunable, created) if prunable else {}
    )
    counts_before = _count_table_rows(
        target, [table for table in published if table in _REPORTED_TABLES]
    )

    def read_retained_files(table: str, mixed: bool) -> DataFrame:
        return published[table].filter(
            _file_id().isin(retained_files.get((table, mixed), []))
        )

    def exclude_new_customers(table: str, df: DataFrame) -> DataFrame:
        skewed_keys = (
            hot_keys(df, "customer_key")["customer_key"]
            if table in _HISTORY_TABLES
            else []
        )
        return salted_lookup(df, created, "customer_key", skewed_keys, "left_anti")

    def roll_back_table(publication: Publication, table: str) -> int:
        df = published[table]
        retained = (
            read_retained_files(table, mixed=False)
            if table in prunable
            else exclude_new_customers(table, df)
        )
        if (table, True) in retained_files:
            retained = retained.unionByName(
                exclude_new_customers(table, read_retained_files(table, mixed=True))
            )
        return publication.rewrite(table, retained).count

    with target.publish() as publication:
        tasks = (partial(roll_back_table, publication, table) for table in published)
        counts_after = dict(zip(published, concurrently(spark, *tasks)))
        publication.finish(run.own(ROLLED_BACK))

    added_counts, report = get_row_counts(run), []
    for metric, tables in REPORTED_TABLES_BY_STEP.items():
        added = added_counts.get(metric, 0)
        removed = sum(
            counts_before[table] - counts_after[table]
            for table in tables
            if table in published
        )
        log.info("%s: removed %d of %d added rows", metric, removed, added)
        report.append((metric, added, removed, added - removed))
    return create_literal_df(spark, report, _REPORT_SCHEMA)


def _count_table_rows(target: Warehouse, tables: list[str]) -> dict[str, int]:
    """Count the published rows of each table in a single metadata-only query."""
    if not tables:
        return {}
    with session_settings(target.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
        row_counts = union_all(
            target.published(table).agg(
                lit(table).alias("name"), count("*").alias("size")
            )
            for table in tables
        )
        # A table with no files has no footers to aggregate, so its count is null.
        return {name: row_count or 0 for name, row_count in row_counts.collect()}


def _file_id() -> Column:
    """Return a hash of the row's file name. Files whose hashes collide are treated as one file."""
    return F.hash("_metadata.file_name")


def _find_files_with_retained_rows(
    tables: Mapping[str, DataFrame], created: DataFrame
) -> dict[tuple[str, bool], list[int]]:
    """Return the IDs of files with at least one retained row, keyed by ``(table, mixed)``.

    A file is mixed if it also contains ``created`` keys. This takes a single aggregation over the
    keys alone, in which partial aggregation reduces a skewed customer to one row per task.
    """
    key_locations = (
        df.select("customer_key", array(lit(table_index), _file_id()).alias("place"))
        for table_index, df in enumerate(tables.values())
    )
    files_by_customer = (
        union_all([*key_locations, created.withColumn("goes", lit(True))])
        .groupBy("customer_key")
        .agg(collect_set("place").alias("places"), expr("count(goes) > 0 AS goes"))
    )
    file_status = (
        files_by_customer.selectExpr("explode(places) AS place", "goes")
        .groupBy(expr("place[0] AS number"), expr("place[1] AS file"))
        .agg(bool_or("goes").alias("mixed"), bool_and("goes").alias("emptied"))
    )
    retained_files = (
        file_status.filter("NOT emptied")
        .groupBy("number", "mixed")
        .agg(collect_list("file"))
    )
    table_names = list(tables)
    return {
        (table_names[table_index], mixed): file_ids
        for table_index, mixed, file_ids in retained_files.collect()
    }
