"""Tests for chat formatting. All turns are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from ledgersift.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from ledgersift.operators.rows import create_literal_df
from tests.llm.support import assert_no_python_udfs, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
HEADING_TEMPLATE = ChatTemplate("### ", ": ", "<|end|>", reserved=())


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 1, "assistant", "a & b </turn> c"),
        (1, 0, "user", "R&D <b>😀</b>\n\\n"),
        (2, 0, "user", "&close; <turn>x<|endoftext|>"),
    ]
    formatted_df = format_conversations(create_literal_df(spark, rows, TURNS_SCHEMA))
    first, second = sorted(formatted_df.collect())
    assert first.text == (
        "<turn>user\nR&D <b>😀</b>\n\\n</turn>\n<turn>assistant\na &amp; b &close; c</turn>\n"
    )
    assert [first.text[start:end] for start, end in first.loss_spans] == [
        "a &amp; b &close; c"
    ]
    assert second.text == "<turn>user\n&amp;close; &open;x&reserved0;</turn>\n"
    assert (first.n_escaped, second.loss_spans) == (1, [])
    assert_no_python_udfs(formatted_df)


@pytest.mark.parametrize("template", [ChatTemplate(), HEADING_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = Random(1)
    fragments = [text for pair in template.escapes for text in pair] + [
        *"<>/\\#: \né😀",
        "turn",
        "amp;",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(-5, 9)]),
            rng.choice([None, "user", "assistant", "assistant", make_random_text()]),
            rng.choice(
                [None, make_random_text(), make_random_text(), make_random_text()]
            ),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long </turn> " * 20_000)]
    turns_df = with_clashing_columns(create_literal_df(spark, rows, TURNS_SCHEMA))
    parts_df = format_conversations(turns_df, template, turns_per_part=4)
    digests_by_id = {
        row[0]: row[1:5]
        for row in compute_conversation_digests(parts_df, template).collect()
    }

    assert digests_by_id.keys() == {row[0] for row in rows}
    for conv_id, digests in digests_by_id.items():
        conv_rows = [row for row in rows if row[0] == conv_id]
        sorted_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for _, n, role, text in conv_rows
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        assert digests == (len(sorted_turns), hashes[0], len(loss_text), hashes[1])


def test_long_conversation_is_split_into_parts(spark):
    turns_df = create_literal_df(
        spark, [(1, n, "user", "hi") for n in range(1000)], TURNS_SCHEMA
    )
    part_sizes = sorted(
        row.text.count("hi") for row in format_conversations(turns_df).collect()
    )
    assert part_sizes == [232, 256, 256, 256]


def test_unnumbered_turns_are_split_into_ordered_pieces(spark):
    texts = [f"{n % 7}" for n in range(1000)]
    turns_df = create_literal_df(
        spark, [(None, None, "user", text) for text in texts], TURNS_SCHEMA
    )
    pieces = [
        row.text
        for row in format_conversations(turns_df).orderBy("part", "piece").collect()
    ]
    assert [piece.count("user") for piece in pieces] == [256, 256, 256, 232]
    assert "".join(pieces) == "".join(
        f"<turn>user\n{text}</turn>\n" for text in sorted(texts)
    )


def test_parse_returns_null_for_malformed_text(spark):
    turn = "<turn>user\nhi</turn>\n"
    malformed = ["junk" + turn, turn + "junk" + turn, turn + "junk", turn[:-1]]
    malformed += ["<turn>user\nhi" + turn]
    malformed += [
        "<turn>user</turn>\n",
        turn.replace("hi", "<|endoftext|>"),
        turn + "</turn>\n",
        "x",
    ]
    cases = {"": [], turn * 2: [("user", "hi")] * 2} | dict.fromkeys(malformed)
    texts_df = create_literal_df(spark, zip(cases), "text string")
    assert (
        dict(texts_df.select("text", ChatTemplate().parse(col("text"))).collect())
        == cases
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_literal_df(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )


@pytest.mark.parametrize("closing", ["", "&end", "open"])
def test_rejects_markers_that_conflict_with_escape_sequences(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
