"""Detect and redact PII using regex patterns supplemented by a skip-chain CRF.

The CRF labels every token. It detects names, secrets and ID numbers from context, and propagates
each label to other mentions of the same word in the document. Tagging takes a single pass with no
shuffle, and each text is modeled as one graph regardless of its length.

Rows are tagged independently, so IDs are ignored and duplicate rows get the same spans. Null or
empty texts have no spans and are left unchanged. A token with even odds of being an entity is not
tagged. Empty input produces empty output, and other columns pass through.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, isnotnull, octet_length, when

from ledgersift.llm.frames import valid_utf8_text, replace_text
from ledgersift.llm.pii_examples import (
    ENTITY_KINDS,
    RepeatedMention,
    Example,
    generate_synthetic_examples,
)
from ledgersift.llm.pii_patterns import Span, find_pattern_spans
from ledgersift.llm.pii_tokens import (
    GLUE,
    JOINER,
    SPACE,
    extract_token_features,
    tokenize,
)
from ledgersift.llm.sampling import sample_texts
from ledgersift.llm.skip_chain import SkipChainCrf
from ledgersift.llm.tuples import ddl_to_arrow_schema
from ledgersift.llm.words import TokenizedTexts, get_text_buffers, chunk_texts

_DETECTION_SCHEMA = (
    "spans array<struct<kind string, start long, end long>>, converged boolean"
)
_BATCH_BYTES = 1 << 19
_EXAMPLES_PER_BATCH = 150
_MIN_COMMON_WORD_COUNT = 10

# Secret spans are expanded over adjacent characters so that no symbol or fragment is left exposed.
_SECRET_PREFIX_CHARS = "!#$%&*+/?@^_~-"
_SECRET_TAIL_PATTERN = re.compile(r"""(?:[^\s"'`“”‘’<>]*[^\s"'`“”‘’<>.,;:)\]}])?""")
_QUOTED_TAIL_PATTERN = re.compile(r'[^"\r\n]*+(?="(?!\w))')


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF and its common words (``ordinary``): frequent and sometimes in lowercase."""

    crf: SkipChainCrf
    ordinary: pa.Array


class DetectionResult(NamedTuple):
    spans: list[Span]
    converged: bool


def fit_tagger(examples: Sequence[Example]) -> PiiTagger:
    """Fit the CRF on one or more texts labeled with spans and repeated mentions.

    Every span's kind must be in ``ENTITY_KINDS``.
    """
    common_words = _find_common_words(
        pa.array([text for text, _ in examples], pa.string())
    )
    num_batches = -(-len(examples) // _EXAMPLES_PER_BATCH)
    batches = [
        _label_tokens(examples[i::num_batches], common_words)
        for i in range(num_batches)
    ]
    return PiiTagger(SkipChainCrf.fit(*zip(*batches)), common_words)


def learn_tagger(
    documents: DataFrame,
    annotated: Sequence[Example] = (),
    max_examples: int = 6_000,
    max_bytes: int = 400_000,
) -> PiiTagger:
    """Fit the CRF on ``annotated`` texts plus synthetic examples generated from this corpus.

    Whole texts are sampled until they total ``max_bytes``, and ``max_examples`` synthetic entities
    are injected into them. Texts larger than ``max_bytes`` are excluded, so the sample stays below
    twice that size. Training needs far more memory than the sample or the model, so it runs on an
    executor.
    """

    @arrow_udf("binary")
    def fit_tagger_udf(samples: pa.Array) -> pa.Array:
        (texts,) = samples.to_pylist()
        tagger = fit_tagger(
            [*annotated, *generate_synthetic_examples(sorted(texts), max_examples)]
        )
        crf = tagger.crf
        return pa.array(
            [pickle.dumps((crf.features, crf.weights, crf.bonds, tagger.ordinary))]
        )

    label_col = when(octet_length("text") <= max_bytes, "prose").alias("label")
    sample_df = sample_texts(
        documents.select(label_col, valid_utf8_text().alias("text")), max_bytes
    )
    *crf_params, common_words = pickle.loads(
        sample_df.select(fit_tagger_udf(collect_list("text"))).first()[0]
    )
    return PiiTagger(SkipChainCrf(*crf_params), common_words)


def detect_pii(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``spans`` and ``converged`` columns, replacing existing columns with those names.

    Spans are ``kind, start, end`` in code points, sorted by start, and may overlap. They include
    all regex matches and every CRF span not fully covered by them. ``converged`` is false if
    message passing hit its iteration limit; unconverged tokens are then treated as entities.
    """
    result_type = pa.struct(ddl_to_arrow_schema(_DETECTION_SCHEMA))

    @arrow_udf(_DETECTION_SCHEMA)
    def detect_pii_udf(texts: pa.Array) -> pa.Array:
        return pa.array([result for _, result in tag(texts, tagger)], result_type)

    result_col = detect_pii_udf(valid_utf8_text())
    return documents.withColumns(
        {name: result_col[name] for name in DetectionResult._fields}
    )


def redact(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        masked = (
            _mask_spans(text, result.spans) for text, result in tag(texts, tagger)
        )
        return pa.array(masked, pa.string())

    return replace_text(
        documents, when(isnotnull("text"), redact_udf(valid_utf8_text()))
    )


def tag(texts: pa.Array, tagger: PiiTagger) -> Iterator[tuple[str, DetectionResult]]:
    """Yield each text in the batch with its detection result."""
    for chunk in chunk_texts(texts, _BATCH_BYTES):
        predictions = _predict_spans(texts[chunk], tagger)
        for text, (crf_spans, converged) in zip(texts[chunk].to_pylist(), predictions):
            spans = find_pattern_spans(text)
            if crf_spans:
                covered = np.zeros(len(text), bool)
                for _, start, end in spans:
                    covered[start:end] = True
                spans += [
                    s
                    for s in _expand_secret_spans(text, crf_spans)
                    if not covered[s.start : s.end].all()
                ]
            yield text, DetectionResult(
                sorted(spans, key=lambda span: span.start), converged
            )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, prev_end = [], 0
    for kind, start, end in spans:
        if start >= prev_end:
            parts += [text[prev_end:start], f"[{kind.upper()}]"]
        prev_end = max(prev_end, end)
    return "".join([*parts, text[prev_end:]])


def _predict_spans(texts: pa.Array, tagger: PiiTagger) -> list[DetectionResult]:
    batch = extract_token_features(texts, tagger.ordinary)
    beliefs = tagger.crf.infer(batch.tokens)
    entity_idx = np.union1d(
        np.flatnonzero(beliefs.scores > 0) // len(ENTITY_KINDS), beliefs.unsettled
    )
    kinds = beliefs.scores[entity_idx].argmax(axis=1)
    continuation_mask = (np.diff(entity_idx, prepend=-2) == 1) & (
        np.diff(kinds, prepend=-1) == 0
    )
    continuation_mask &= np.isin(batch.tokens.gaps[entity_idx], [SPACE, JOINER, GLUE])

    unconverged_rows = set(
        _locate_words(texts, batch.words, beliefs.unsettled)[0].tolist()
    )
    results = [
        DetectionResult([], row not in unconverged_rows) for row in range(len(texts))
    ]
    columns = *_locate_words(texts, batch.words, entity_idx), kinds, continuation_mask
    for row, start, end, kind, is_continuation in zip(
        *(column.tolist() for column in columns)
    ):
        spans = results[row].spans
        spans.append(
            Span(
                ENTITY_KINDS[kind], spans.pop().start if is_continuation else start, end
            )
        )
    return results


def _expand_secret_spans(text: str, spans: list[Span]) -> Iterator[Span]:
    """Expand each secret over adjacent characters, or to the closing double quote if quoted."""
    prev_end = 0
    for kind, start, end in spans:
        if end <= prev_end:
            continue
        if kind == "secret":
            while start > prev_end and text[start - 1] in _SECRET_PREFIX_CHARS:
                start -= 1
            quoted_match = text.endswith('"', 0, start) and _QUOTED_TAIL_PATTERN.match(
                text, end
            )
            end = (quoted_match or _SECRET_TAIL_PATTERN.match(text, end)).end()
        yield Span(kind, start, prev_end := end)


def _find_common_words(texts: pa.Array) -> pa.Array:
    words = tokenize(texts)
    lower_vocab = pc.utf8_lower(words.vocabulary).dictionary_encode()
    counts = np.bincount(words.codes)
    lower_counts = counts * np.asarray(pc.utf8_is_lower(words.vocabulary))
    lower_freq, total_freq = (
        np.bincount(lower_vocab.indices, weights) for weights in (lower_counts, counts)
    )
    return lower_vocab.dictionary.filter(
        (total_freq >= _MIN_COMMON_WORD_COUNT) & (20 * lower_freq >= total_freq)
    )


def _label_tokens(examples: Sequence[Example], common_words: pa.Array) -> tuple:
    """Return the tokens, their one-hot labels and a mask of entity tokens with a context cue."""
    texts = pa.array([text for text, _ in examples], pa.string())
    batch = extract_token_features(texts, common_words)
    rows, starts, _ = _locate_words(
        texts, batch.words, np.arange(len(batch.words.codes))
    )
    position_keys = rows << 32 | starts
    labels = np.zeros((len(rows), len(ENTITY_KINDS)))
    has_cue = np.zeros((len(rows), 1))
    for row, (_, spans) in enumerate(examples):
        for span in spans:
            token_slice = slice(
                *position_keys.searchsorted(
                    [row << 32 | span.start, row << 32 | span.end]
                )
            )
            labels[token_slice] = np.arange(len(ENTITY_KINDS)) == ENTITY_KINDS.index(
                span.kind
            )
            has_cue[token_slice] = not isinstance(span, RepeatedMention)
    return batch.tokens, labels, has_cue


def _locate_words(
    texts: pa.Array, words: TokenizedTexts, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index and the start and end code point offsets of each selected word."""
    data, offsets = get_text_buffers(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    rows = words.bounds.searchsorted(indices, "right") - 1
    byte_offsets = offsets[rows], words.starts[indices], words.ends[indices]
    text_starts, starts, ends = (
        offset - continuation_bytes.searchsorted(offset) for offset in byte_offsets
    )
    return rows, starts - text_starts, ends - text_starts
