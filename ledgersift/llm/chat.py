"""Render conversations as round-trip-validated training text, using built-in expressions only.

The grammar is ``(opening role separator text closing newline)*``. Each turn is rendered, parsed
back and compared with its source. Control strings are escaped one at a time until the two match,
so content without conflicts is left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    forall,
    format_string,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from ledgersift.llm.frames import evaluate_once, text_or_empty
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.numbering import add_row_numbers
from ledgersift.runtime import materialize, materialize_with_metric

_CHUNK_KEY_COLUMNS = ("conv_id", "part", "piece")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters. ``reserved`` lists additional strings that must be escaped in content."""

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        codes = "".join(code for _, code in self.escapes)
        for marker in (self.opening, self.separator, self.closing, *self.reserved):
            if marker in codes or set(marker) & set("&;"):
                raise ValueError(
                    f"{marker!r} could not be told from an escape such as '&open;'"
                )

    @property
    def escapes(self) -> list[tuple[str, str]]:
        """``(marker, escape code)`` pairs in the order tried. The last applies to roles only."""
        reserved = [
            (marker, f"&reserved{n};") for n, marker in enumerate(self.reserved)
        ]
        markers = [(self.closing, "&close;"), (self.opening, "&open;"), *reserved]
        return [("&", "&amp;"), *markers, (self.separator, "&sep;")]

    def escape(self, content: Column, depth: int) -> Column:
        for marker, code in self.escapes[:depth]:
            content = replace(content, lit(marker), lit(code))
        return content

    def unescape(self, content: Column) -> Column:
        for marker, code in reversed(self.escapes):
            content = replace(content, lit(code), lit(marker))
        return content

    def head(self, role: Column) -> Column:
        return concat(lit(self.opening), role, lit(self.separator))

    def render(self, role: Column, text: Column) -> Column:
        return concat(self.head(role), text, lit(self.closing + "\n"))

    def parse(self, rendered: Column) -> Column:
        """Parse text into ``role, text`` structs, or return null if it violates the grammar."""

        def parse_turn(segment: Column) -> Column:
            content = segment
            for marker in (self.closing, *self.reserved):
                content = substring_index(content, marker, 1)

            def parse_fields(fields: Column) -> Column:
                role, text = get(fields, 0), get(fields, 1)
                is_valid = segment == concat(
                    role, lit(self.separator), text, lit(suffix)
                )
                return when(
                    is_valid,
                    _build_turn_struct(self.unescape(role), self.unescape(text)),
                )

            return evaluate_once(
                split(content, re.escape(self.separator), 2), parse_fields
            )

        suffix = self.closing + "\n"
        segments = split(rendered, re.escape(self.opening))
        turns = transform(F.filter(segments, lambda _, i: i > 0), parse_turn)
        valid_start = rendered.startswith(self.opening) | (rendered == "")
        return evaluate_once(
            turns, lambda parsed: when(valid_start & forall(parsed, isnotnull), parsed)
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` as ``conv_id, part, piece, text, loss_spans, n_escaped``.

    A part covers ``turns_per_part`` turn numbers and is split into pieces if duplicate numbers
    push it over that many turns. A very long conversation is thus spread over many rows and tasks;
    concatenate the rows by part and piece to rebuild it. ``loss_spans`` holds the code point range
    ``[start, end)`` of each text whose role is in ``loss_roles``. ``n_escaped`` counts the turns
    that needed escaping. The job fails if an output row does not parse back to its source.

    A null role or text is treated as empty, null turn numbers sort last and null ids form one
    conversation. Duplicate and very long turns are kept; ties are broken by role, then text. Empty
    input returns no rows. Other columns are ignored.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    source = _build_turn_struct(text_or_empty("role"), text_or_empty("text"))
    rows = turns.select("conv_id", turn_number.alias("turn"), source.alias("source"))
    rows = _assign_chunks(rows, turns_per_part).repartition(*_CHUNK_KEY_COLUMNS)
    escaped = rows.withColumn(
        "safe", _escape_minimally(col("source"), template)
    ).select("*", "safe.*")

    role, text = col("role"), col("text")
    rendered = template.render(role, text)
    window = Window.partitionBy(*_CHUNK_KEY_COLUMNS).orderBy("turn", "source")
    running_length = F.sum(length(rendered)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = running_length - length(rendered) + length(template.head(role))
    with_offsets = escaped.withColumns(
        {"start": start, "end": start + length(text), "rendered": rendered}
    )
    parts = with_offsets.groupBy(*_CHUNK_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end", "rendered", "source"))).alias(
            "turns"
        ),
        count_if("escaped").alias("n_escaped"),
    )

    def validate_round_trip(chunk_text: Column) -> Column:
        error_message = format_string("conversation %s does not parse back", "conv_id")
        round_trips = template.parse(chunk_text) == col("turns.source")
        return when(round_trips, chunk_text).otherwise(raise_error(error_message))

    loss_turns = F.filter(
        "turns", lambda turn: turn["source"]["role"].isin(list(loss_roles))
    )
    spans = transform(loss_turns, lambda turn: turn.dropFields("rendered", "source"))
    validated_text = evaluate_once(
        array_join("turns.rendered", ""), validate_round_trip
    ).alias("text")
    return parts.select(
        *_CHUNK_KEY_COLUMNS, validated_text, spans.alias("loss_spans"), "n_escaped"
    )


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts and hash each conversation's turns and loss-span text.

    SHA-256 digests cannot be combined across chunks, so unlike formatting, this audit collects
    each conversation into one row. Text is only shuffled for multi-part conversations.
    """

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            substr("text", span["start"] + 1, span["end"] - span["start"])
        )

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def hash_if_single_part(name: str) -> Column:
        return when(isnull("several"), sha2(name, 256)).otherwise(col(name)).alias(name)

    def finalize_digest(name: str) -> Column:
        joined = array_join(f"parts.{name}", "")
        return when(size("parts") > 1, sha2(joined, 256)).otherwise(joined)

    part_counts = parts.groupBy(array("conv_id")).count().toDF("key", "several")
    parsed = parts.select(
        array("conv_id").alias("key"),
        "*",
        transform(template.parse(col("text")), serialize_turn).alias("spelled"),
        array_join(transform("loss_spans", extract_span_text), "").alias("loss"),
    ).withColumn("turns", array_join("spelled", ""))
    chunk = struct(
        "part", "piece", hash_if_single_part("turns"), hash_if_single_part("loss")
    )
    return (
        lookup_join(parsed, materialize(part_counts.filter("several > 1")), "key")
        .groupBy("conv_id")
        .agg(
            F.sum(size("spelled")).alias("n_turns"),
            F.sum(length("loss")).alias("loss_chars"),
            F.sum(length("text")).alias("formatted_chars"),
            F.sum("n_escaped").alias("n_escaped"),
            sort_array(collect_list(chunk)).alias("parts"),
        )
        .select(
            "conv_id",
            "n_turns",
            finalize_digest("turns").alias("turns_sha256"),
            "loss_chars",
            finalize_digest("loss").alias("loss_sha256"),
            "formatted_chars",
            "n_escaped",
        )
    )


def _assign_chunks(turns: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``part`` and ``piece`` columns. Only turns in oversized parts are sorted and numbered."""
    rows = turns.selectExpr("*", f"turn DIV {chunk_size} AS part", "0L AS piece")
    keyed = rows.withColumn("key", struct("conv_id", "part"))
    oversized_parts = (
        keyed.groupBy("conv_id", "part").count().filter(col("count") > chunk_size)
    )
    keys = oversized_parts.select(struct("conv_id", "part").alias("key"))
    oversized_keys, n_oversized = materialize_with_metric(keys, count("*"))
    if not n_oversized:
        return rows
    regular, oversized = (
        lookup_join(keyed, oversized_keys, "key", how)
        for how in ("left_anti", "left_semi")
    )
    # A unique tiebreaker lets range partitioning split a run of identical rows.
    with_tiebreaker = materialize(
        oversized.withColumn("serial", monotonically_increasing_id())
    )
    numbered = add_row_numbers(
        with_tiebreaker, ["key", "turn", "source", "serial"], "number"
    )
    chunked = numbered.withColumn("piece", expr(f"(number - 1) DIV {chunk_size}"))
    return regular.select(rows.columns).union(chunked.select(rows.columns))


def _build_turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _escape_minimally(source: Column, template: ChatTemplate) -> Column:
    """Return ``role, text, escaped`` at the lowest escape depth that round-trips."""
    candidates = []
    max_depth = len(template.escapes)
    for depth in range(max_depth + 1):
        role = template.escape(source["role"], depth)
        text = template.escape(source["text"], min(depth, max_depth - 1))
        round_trips = template.parse(template.render(role, text)) == array(source)
        candidates.append(
            when(
                round_trips,
                _build_turn_struct(role, text).withField("escaped", lit(depth > 0)),
            )
        )
    return coalesce(
        *candidates, raise_error(lit("the template's markers overlap each other"))
    )
