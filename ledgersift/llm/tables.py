"""Read the corpus tables from a data directory.

``documents`` has ``doc_id, text, source`` and any additional columns. ``labels`` has ``doc_id`` and
the 0/1 columns ``quality`` and ``toxic``. ``benchmark`` has ``item_id, text``, and
``conversations`` has ``conv_id, turn, role, text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
