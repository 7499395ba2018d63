"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgersift.operators.rows import create_literal_df
from tests.llm.support import documents, generate_text, with_clashing_columns


def write_input_tables(spark, data_dir, rows, labels, items) -> str:
    tables = {
        "documents": with_clashing_columns(documents(spark, rows)).withColumn(
            "n_chars", lit(0)
        ),
        "labels": create_literal_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_literal_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100), ["web", None][n % 2]) for n in range(30)]
    low_quality_rows = [
        (n, generate_text(n, 100).replace(" ", "### "), "web") for n in range(100, 112)
    ]
    empty_or_duplicate_rows = [
        (200, None, None),
        (None, "", "web"),
        (201, clean_rows[1][1] + " too", "web"),
        clean_rows[2],
    ]
    contaminated_row = (
        202,
        f"{generate_text(202, 80)} {generate_text(500, 20)}",
        "web",
    )
    pii_row = (203, f"{generate_text(203, 80)} to@mail.example", None)
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 109)]
    rows = [
        *clean_rows,
        *low_quality_rows,
        *empty_or_duplicate_rows,
        contaminated_row,
        pii_row,
    ]
    data_dir = write_input_tables(
        spark, tmp_path, rows, labels, [(0, generate_text(500, 40))]
    )

    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    expected = {n: text for n, text, _ in clean_rows} | {
        203: f"{generate_text(203, 80)} [EMAIL]"
    }
    assert sorted((row.doc_id, row.text) for row in mixed_rows if row.epoch == 0) == [
        *expected.items()
    ]
    assert sum(len(row.text.split()) for row in mixed_rows) == int(1.5 * 3081)
    assert all(
        row.n_chars == len(row.text) and row.score == "own" for row in mixed_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )


LONG = (3, generate_text(3, 60_000), "web")
TWICE = (4, generate_text(4, 70), None)
NO_ID = (None, generate_text(5, 70), "web")
NO_WORDS = [(None, None, None), (1, None, "web"), (2, "", None)]
EDGE_CASE_ROWS = [*NO_WORDS, LONG, TWICE, TWICE, NO_ID]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", NO_WORDS),
        ("near_duplicates", [TWICE]),
        ("decontamination", []),
        ("personal_data", []),
        ("source_mixing", NO_WORDS),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, dropped):
    labels = [(None, None), (3, 1)]
    items = [(None, None), (0, "zz")]
    data_dir = write_input_tables(spark, tmp_path, EDGE_CASE_ROWS, labels, items)
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    output_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, data_dir)
    output_rows = [row[:3] for row in output_df.collect() if row.epoch in ("own", 0)]
    assert Counter(output_rows) == Counter(EDGE_CASE_ROWS) - Counter(dropped)
    assert output_df.columns == input_df.columns + ["taken"] * (name == "source_mixing")
