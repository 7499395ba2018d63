"""Lookup table of codes, labels and settings, keyed by ``code_set`` and ``code``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit


class CodeBook:
    """Filtered views of the code lookup table.

    Jobs join to these without a hint. Spark uses a broadcast join while the table is below the
    broadcast threshold, and a shuffle join with skew handling above it.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def entries(self, code_set: str) -> DataFrame:
        """Return the rows of one code set, with all columns."""
        return self._rows.filter(col("code_set") == code_set)

    def codes(self, code_set: str, code_col: str) -> DataFrame:
        """Return the codes of a code set as a single column named ``code_col``."""
        return self.entries(code_set).select("code").toDF(code_col)

    def labels(self, code_set: str, code_col: str, label_col: str) -> DataFrame:
        """Return the codes and labels of a code set under the given column names."""
        return self.entries(code_set).select("code", "label").toDF(code_col, label_col)

    def setting(self, name: str) -> Column:
        """Return a setting's string value as a scalar subquery, which is null if it is missing."""
        return (
            self.entries("SETTING").filter(col("code") == name).select("label").scalar()
        )

    def int_setting(self, name: str, default: int | None = None) -> Column:
        """Return a setting as an integer, or ``default`` if it is missing or cannot be parsed."""
        return coalesce(self.setting(name).try_cast("int"), lit(default))
