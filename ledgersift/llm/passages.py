"""Find long, word-aligned passages that occur in more than one document.

Identical passages select the same suffix as their minimizer, so only passages around suffixes with
a match in the index need checking. They are shuffled as 64-bit rolling hashes of their bytes, one
*run* per suffix. All passages in a run overlap, so its shared passages cover one contiguous span
of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sequence,
    struct,
)
from xxhash import xxh3_64_digest

from ledgersift.llm.stretches import Span
from ledgersift.llm.suffixes import (
    MatchRule,
    select_passage_minimizers,
    find_passage_bounds,
)

# ``prefix, size, block, row, first, digests``: ``size`` consecutive passages, starting at word
# ``first``, whose minimizer has this prefix. Empty digests mean the whole run is known to be shared.
PassageRun = tuple[bytes, int, int, int, int, bytes]

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def iter_passage_runs(
    texts: Mapping[int, bytes], seeds: set[tuple], rule: MatchRule
) -> Iterator[PassageRun]:
    """Yield the passage runs for the seed suffixes ``block, row, position`` in a block of texts."""
    max_length = max(map(len, texts.values()), default=0)
    first_rows = {}
    powers, inverses = (
        np.full(max_length, base, np.uint64).cumprod()
        for base in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    for (block, row), doc_seeds in groupby(sorted(seeds), itemgetter(0, 1)):
        text, positions = texts[row], [position for *_, position in doc_seeds]
        starts, ends = find_passage_bounds(text, rule)
        terms = np.frombuffer(text, np.uint8) * powers[: len(text)]
        prefix_sums, minimizers = terms.cumsum(), select_passage_minimizers(
            text, starts, ends, rule
        )
        hashes = (
            (prefix_sums[ends - 1] - prefix_sums[starts] + terms[starts])
            * inverses[starts]
        ).tobytes()
        bounds = (
            minimizers.searchsorted(positions, side).tolist()
            for side in ("left", "right")
        )
        for position, first, stop in zip(positions, *bounds):
            if digests := hashes[8 * first : 8 * stop]:
                is_duplicate = first_rows.setdefault(digests, row) != row
                prefix = xxh3_64_digest(text[position : position + rule.prefix])
                # Digests from two documents are enough to prove a run is shared, so omit the rest.
                omit_digests = is_duplicate and first_rows[digests] is None
                if is_duplicate:
                    first_rows[digests] = None
                yield prefix, stop - first, block, row, first, (
                    b"" if omit_digests else digests
                )


def find_shared_spans(runs: Iterable[PassageRun], passage_words: int) -> Iterator[Span]:
    """Yield the word spans of shared passages. ``runs`` must be sorted by prefix and document."""
    for _, group in groupby(runs, itemgetter(0)):
        group, seen, shared = list(group), set(), set()
        all_shared = (
            group[0][2:4] != group[-1][2:4] and len({run[-1] for run in group}) == 1
        )
        for _, doc_runs in groupby([] if all_shared else group, itemgetter(2, 3)):
            doc_hashes = set(
                memoryview(b"".join(run[-1] for run in doc_runs)).cast("q")
            )
            shared |= seen & doc_hashes
            seen |= doc_hashes
        for _, size, block, row, first, digests in group:
            hashes = memoryview(digests).cast("q")
            if all_shared or shared.issuperset(hashes):
                yield block, row, first, first + size - 1 + passage_words
            elif matches := [
                word_idx
                for word_idx, value in enumerate(hashes, first)
                if value in shared
            ]:
                yield block, row, matches[0], matches[-1] + passage_words


def find_shared_spans_skewed(runs: DataFrame, passage_words: int) -> DataFrame:
    """Find shared spans for skewed prefixes, which have too many runs for one task.

    Unlike :func:`find_shared_spans`, this aggregates by passage hash. Passages that occur in only
    one document are removed from their runs, and the remaining passages are shared.
    """
    run_key = "block", "row", "first"
    unresolved_runs = runs.filter("length(digests) > 0")
    passages = unresolved_runs.selectExpr("*", "explode(sequence(0, size - 1)) AS at")
    doc_passages = passages.groupBy(
        expr("substr(digests, 8 * at + 1, 8) AS digest"), "block", "row"
    ).agg(collect_list(struct(*run_key, "at")).alias("places"))
    doc_counts = doc_passages.groupBy("digest").agg(
        count("*").alias("n"), F.min("places").alias("places")
    )
    unshared = doc_counts.filter("n = 1").select(inline("places"))
    combined = runs.select(*run_key, "size").unionByName(
        unshared, allowMissingColumns=True
    )
    shared_offsets = array_except(
        sequence(lit(0), F.max("size") - 1), collect_list("at")
    )
    shared = (
        combined.groupBy(*run_key)
        .agg(shared_offsets.alias("kept"))
        .filter("size(kept) > 0")
    )
    span_bounds = (
        "first + array_min(kept)",
        f"first + array_max(kept) + {passage_words}",
    )
    return shared.selectExpr("block", "row", *span_bounds)
