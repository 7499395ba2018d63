"""Read and write RFC 4180 CSV, preserving text values exactly."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import AtomicType

from ledgersift.sources.folders import WriteResult, StagedOverwrite, StorageFormat

log = logging.getLogger(__name__)

# Spark's defaults would trim values, escape with backslashes, drop NUL characters and end a record
# at any line break.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable, so keep each file small enough for a single task.
_EXPORT_OPTIONS = {**_CSV_DIALECT, "quoteAll": "true", "maxRecordsPerFile": "1000000"}
QUOTED_CSV = StorageFormat("csv", options=_EXPORT_OPTIONS)

# Trimming affects only unquoted values, and is needed to handle CRLF line endings after them.
_IMPORT_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreTrailingWhiteSpace": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def export_csv(rows: DataFrame, folder: str) -> WriteResult:
    """Write ``rows`` as fully quoted CSV directly in ``folder``, overwriting any previous export.

    Nulls are written as empty fields. Nested columns are dropped because CSV cannot represent them.
    """
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    string_df = rows.select(
        [col(column).cast("string") for column in atomic_cols]
    ).fillna("")
    result = StagedOverwrite(folder, string_df, QUOTED_CSV).show()
    log.info("exported %d rows to %s", result.count, folder)
    return result


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV ``columns`` as strings.

    Quoted values are preserved, empty values become null, and any byte-order mark is stripped.
    The scan fails if a header does not match ``columns`` or a record has the wrong field count.
    """
    schema = ", ".join(f"`{name}` string" for name in columns)
    return spark.read.schema(schema).options(**_IMPORT_OPTIONS).csv(str(path))
