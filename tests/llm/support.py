"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgersift.operators.rows import create_literal_df
from tests.support import get_executed_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "row key size origin digest node block segment spans score kept label epoch n_words n_tokens"
    " stays odd.name"
).split()


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return create_literal_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in CLASHING_COLUMNS})


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no long passage with text from another seed."""
    rng = Random(seed)
    letters = "abcdefghilmnoprstuéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
