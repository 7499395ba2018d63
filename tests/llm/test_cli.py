"""End-to-end tests for the corpus CLI. All texts, turns and addresses are synthetic."""

from __future__ import annotations

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgersift.llm.cli import main
from tests.llm.support import generate_text
from tests.support import read_column_without_spark


@pytest.fixture
def table(tmp_path):
    """Write columns to a new Parquet file and return its path."""
    file_ids = count()

    def write_parquet(**columns) -> str:
        pq.write_table(
            pa.table(columns), path := str(tmp_path / f"{next(file_ids)}.parquet")
        )
        return path

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Run a command and return the sorted values of one output column."""

    def run_command(column: str, command: str, input_path: str, *options: str) -> list:
        main([command, input_path, str(tmp_path / "out"), *options], spark)
        return read_column_without_spark(tmp_path / "out", column)

    return run_command


def test_format_chats_emits_loss_spans_for_given_roles(table, run):
    turns = table(
        conv_id=[1, 1], turn=[0, 1], role=["user", "assistant"], text=["hi", "hello"]
    )
    spans = run("loss_spans", "format-chats", turns, "--loss-roles", "user")
    assert spans == [[{"start": len("<turn>user\n"), "end": len("<turn>user\nhi")}]]


def test_mix_applies_source_weights(table, run):
    corpus = table(
        doc_id=[1, 2, 3], text=["a a a a", "b b b b", "c c c c"], source=list("abc")
    )
    mixed_texts = run(
        "text", "mix", corpus, "--weights", "a=2", "b=1", "--scale", "0.5"
    )
    assert mixed_texts == ["a a a a", "b b"]


def test_decontaminate_matches_across_gaps_within_slop(table, run):
    corpus = table(doc_id=[1, 2], text=["one two and three", "one and two and three"])
    options = (
        "--benchmark",
        table(item_id=[1], text=["one two three four"]),
        "--window",
        "3",
    )
    assert run("doc_id", "decontaminate", corpus, *options, "--slop", "1") == [2]


def test_filter_quality_prints_and_applies_learned_rules(table, run, capsys):
    texts = [
        generate_text(n, 60).replace(" ", "### " if n >= 12 else " ") for n in range(24)
    ]
    corpus = table(doc_id=range(24), text=texts)
    labels = table(doc_id=range(3, 21), quality=[1] * 9 + [0] * 9)
    assert run("doc_id", "filter-quality", corpus, "--labels", labels) == list(
        range(12)
    )
    assert "reject if " in capsys.readouterr().out


def test_rejects_existing_output_dir_before_reading_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["deduplicate", str(tmp_path / "absent"), str(tmp_path)], spark)
    assert "exists already" in capsys.readouterr().err


def test_search_returns_top_ranked_documents(table, run):
    corpus = table(doc_id=[1, 2, 3], text=["red fox", "red hen", "grey owl"])
    queries = table(item_id=[7], text=["Red hen"])
    assert run("doc_id", "search", corpus, "--queries", queries, "--top", "1") == [2]


def test_identify_languages_predicts_missing_labels(table, run):
    corpus = table(
        text=["the other one", "der die das", "das der"], lang=["en", "de", None]
    )
    assert run("lang_pred", "identify-languages", corpus) == ["de", "de", "en"]


def test_verify_reports_rows_that_differ_from_manifest(spark, table, run, tmp_path):
    before, after = (
        table(doc_id=[1, 2], source=["a", "a"], text=["x", last_text])
        for last_text in "yz"
    )
    manifest_args = "--manifest", str(tmp_path / "manifest")
    main(
        [
            "prove",
            before,
            str(tmp_path / "proofs"),
            *manifest_args,
            "--fields",
            "doc_id",
            "text",
        ],
        spark,
    )
    assert run("doc_id", "verify", after, *manifest_args) == [2, 2]
