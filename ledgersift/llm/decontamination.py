"""Find and drop training documents that overlap a benchmark, using a positional index.

A null or empty text has no words, in both documents and benchmark items. Each document row is
reported separately. Items that share an id count as one; an item with a null id still matches but
is omitted from ``item_ids``. A very long text is indexed in full, in its own segment. The
contamination threshold is inclusive. An empty corpus returns no rows, and an empty benchmark
leaves all documents clean. Extra input columns never collide with internal ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ledgersift.llm.frames import valid_utf8_text, row_as_struct
from ledgersift.llm.phrase_index import (
    PhraseWindows,
    build_index,
    document_key_columns,
    get_indexed_documents,
    search,
)
from ledgersift.operators.joins import lookup_join
from ledgersift.operators.rows import union_all
from ledgersift.runtime import materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for benchmark matching and the contamination threshold.

    A word is a hit if it falls within a match of ``window`` consecutive words of an item, allowing
    up to ``slop`` intervening words. A document is contaminated if at least ``min_hit_percent`` of
    its words are hits. Each index scan searches about ``block_bytes`` of items, which limits the
    data sent to the executors at once. A block is several times the size of a segment, so the
    extra scans for a larger benchmark are cheap relative to the search itself.
    """

    window: int = 13
    slop: int = 0
    min_hit_percent: int = 5
    block_bytes: int = 32 << 20


def find_benchmark_matches(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Search ``index`` for every word window of every benchmark item (``item_id, text``)."""
    items = benchmark.select(
        col("item_id").cast("string"), valid_utf8_text().alias("text")
    )
    items = items.distinct()
    total_bytes = items.select(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_blocks = total_bytes // rule.block_bytes + 1
    item_block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    matches = []
    for block_id in range(n_blocks):
        ids, texts = (
            column.combine_chunks()
            for column in items.filter(item_block == block_id).toArrow()
        )
        phrases = PhraseWindows.windows(ids, texts, rule.window)
        matches.append(materialize(search(index, phrases, rule.slop)))
    return union_all(matches)


def compute_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, contaminated`` for each indexed document.

    ``item_ids`` holds the ids of the matching benchmark items, as sorted strings.
    """
    return _score_contamination(index, benchmark, rule).drop("text_hash")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return clean rows with all their columns, even if they share an id with a contaminated row."""
    report = _score_contamination(build_index(documents), benchmark, rule).filter(
        "contaminated"
    )
    contaminated_keys = materialize(
        report.select(struct("doc_id", "text_hash").alias("key")).distinct()
    )
    keyed = documents.select(
        struct(*document_key_columns()), row_as_struct(documents)
    ).toDF("key", "row")
    return lookup_join(keyed, contaminated_keys, "key", "left_anti").select("row.*")


def _score_contamination(
    index: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    hits = (
        find_benchmark_matches(index, benchmark, rule)
        .groupBy("segment", "row")
        .agg(
            _span_union_length(sort_array(collect_set(struct("start", "end")))).alias(
                "n_hit"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    documents = get_indexed_documents(index).join(hits, ["segment", "row"], "left")
    n_hit = coalesce("n_hit", lit(0))
    return documents.select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rule.min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start."""

    def build_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        start, end = (greatest(span[field], acc["reach"]) for field in ("start", "end"))
        return build_state(acc["covered"] + end - start, end)

    return aggregate(spans, build_state(lit(0), lit(0)), merge_span)["covered"]
