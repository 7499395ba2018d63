"""Validate message files so that an invalid file is reported instead of failing the replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    isnull,
    length,
    lit,
    regexp_extract,
    upper,
    when,
)

from ledgersift.functions.text import WHITESPACE
from ledgersift.sources.text_files import read_text_files

FILE_SUFFIX = ".txt"
# File names follow bank_date_reference_sequence.txt; only the reference may contain underscores.
NAME_PARTS = ["bank_no", "file_date", "reference", "sequence_no"]
NAME_PATTERN = r"\A([^_]+)_([^_]+)_(.+)_([^_]+)\.txt\z"

MANIFEST_COLUMNS = ["file_name", *NAME_PARTS, "status", "body_chars"]


def scan_messages(spark: SparkSession, directory: str, prefix: str) -> DataFrame:
    """Read the files in ``directory`` whose names start with ``prefix`` and apply :func:`validate_files`."""
    return validate_files(read_text_files(spark, directory, prefix, FILE_SUFFIX))


def validate_files(files: DataFrame) -> DataFrame:
    """Parse each ``file_name`` into its parts and add a ``status``: OK, BAD_NAME, DUPLICATE or EMPTY.

    For each reference, the first file by name is the original. Originals are found by aggregation and
    joined back on file name, so a heavily duplicated reference does not cause partition skew.
    Including the reference in the join key tells Spark that each file has at most one match, so the
    optimizer can eliminate the join from any plan that does not use the status.
    """
    has_valid_name = col("file_name").rlike(NAME_PATTERN)
    parts = {
        part: when(has_valid_name, regexp_extract("file_name", NAME_PATTERN, group))
        for group, part in enumerate(NAME_PARTS, start=1)
    }
    # Compute body stats before the join so that reports that omit the bodies do not shuffle them.
    is_blank = btrim("body", lit(WHITESPACE)) == ""
    body_stats = {"body_chars": length("body"), "is_blank": is_blank}
    parsed = files.withColumns(
        {**body_stats, **parts, "reference_key": upper(parts["reference"])}
    )
    originals = parsed.groupBy("reference_key").agg(
        F.min("file_name").alias("file_name"), lit(True).alias("is_original")
    )
    status = (
        when(isnull("reference"), "BAD_NAME")
        .when(isnull("is_original"), "DUPLICATE")
        .when(col("is_blank"), "EMPTY")
        .otherwise("OK")
    )
    joined = parsed.join(originals, ["file_name", "reference_key"], "left")
    return joined.withColumn("status", status).drop(
        "reference_key", "is_original", "is_blank"
    )
