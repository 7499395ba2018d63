"""Read directories of text files that hold one document per file."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    replace,
    substring_index,
    url_decode,
)

from ledgersift.filesystem import StoragePath
from ledgersift.runtime import (
    materialize_with_metric,
    create_scratch_dir,
    session_settings,
)

_SMALL_FILE_SETTINGS = {
    # List files on the executors, and skip block locations, which small files do not need.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "0",
    "spark.sql.sources.ignoreDataLocality": "true",
    # By default a task would get at most 32 files.
    "spark.sql.files.openCostInBytes": str(64 << 10),
}


def read_text_files(
    spark: SparkSession, folder: str, prefix: str, suffix: str
) -> DataFrame:
    """Return the ``file_name`` and UTF-8 ``body`` of each ``<prefix>*<suffix>`` file in ``folder``.

    Zero-byte files are included, and invalid UTF-8 is replaced with U+FFFD. Subdirectories and
    hidden files, whose names start with a dot or an underscore, are skipped. Raises
    FileNotFoundError if no file matches.

    The directory is listed once, and each file is opened once and copied to scratch storage. Spark
    keeps the listing on the driver while planning the scan, so batch millions of files by prefix.
    """
    location = StoragePath(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    path = col("path")
    pattern = f"{_escape_glob(prefix)}*{_escape_glob(suffix)}"
    encoded_name = substring_index(path, "/", -1)
    is_top_level = path.endswith(concat(lit(f"{location.encoded_path}/"), encoded_name))

    with session_settings(spark, _SMALL_FILE_SETTINGS):
        # Without recursive lookup, a directory named like a partition would hide all other files.
        reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
        binary_df = reader.load(_escape_glob(location.uri), "binaryFile")
        body = make_valid_utf8(col("content").cast("string")).alias("body")
        text_df = binary_df.select(
            col("_metadata.file_path").alias("path"), body
        ).filter(is_top_level)
        non_empty_df, non_empty_count = materialize_with_metric(
            text_df.select(_decode_file_name(encoded_name), "body"), count("*")
        )

    # The scan skips zero-byte files, so recover them from its file listing.
    listed_df = (
        _list_input_files(binary_df)
        .filter(is_top_level)
        .select(_decode_file_name(encoded_name))
    )
    if not non_empty_count and listed_df.isEmpty():
        raise FileNotFoundError(f"no file in {folder} matches {prefix}*{suffix}")
    empty_files_df = listed_df.join(non_empty_df, "file_name", "left_anti")
    return non_empty_df.union(empty_files_df.withColumn("body", lit("")))


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``.

    The listing is written to a scratch file so that no plan or task has to embed the whole list.
    """
    spark = df.sparkSession
    listing_path = (
        StoragePath(spark, create_scratch_dir(spark, "listing")) / "paths.txt"
    )
    listing_path.create_listing(df)
    return spark.read.text(listing_path.uri).toDF("path")


def _decode_file_name(encoded_name: Column) -> Column:
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")


def _escape_glob(text: str) -> str:
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", text)
