"""Import the watchlists that compliance staff maintain manually in spreadsheets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.dates import parse_date
from ledgersift.sources.csv_files import read_text_csv
from ledgersift.sources.folders import WriteResult
from ledgersift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Expected header columns of an import file, in order.
MANUAL_LIST_FIELDS = (
    "source entry_name native_name tax_id_type tax_id address state country id_type id_other "
    "issued_by remark id_number dob action"
).split()


def read_manual_list(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the CSV files at ``path``, parsing ``dob`` as a date where valid."""
    return read_text_csv(spark, path, MANUAL_LIST_FIELDS).withColumn(
        "dob", parse_date("dob")
    )


def import_manual_list(
    warehouse: Warehouse, path: str, table: str = "manual_list"
) -> WriteResult:
    """Append the files' records to ``table``; if any file is rejected, nothing is appended."""
    with warehouse.publish() as publication:
        write_result = publication.append(
            table, read_manual_list(warehouse.spark, path)
        )
    log.info("imported %d watchlist records from %s", write_result.count, path)
    return write_result
