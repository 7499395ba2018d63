"""Token features for the PII tagger: word shape, separators (gaps) and surrounding context.

Adjacent tokens are grouped into a *phrase* by shape and separator, as in "Ana de la Vega" or
"x9.k2/ab". Each token gets the context features of its whole phrase but is labeled individually.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.skip_chain import GAP_KINDS, WORD_KINDS, Tokens
from ledgersift.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    combine_hashes,
    hash_strings,
    split_words,
    get_text_buffers,
    unicode_punctuation_mask,
)

# Lowercase words that can appear within a name.
NAME_PARTICLES = "al bin da de del della den der di du el la le van von".split()

# Kinds of gap between two tokens. GLUE is punctuation without whitespace, and JOINER is a hyphen,
# an apostrophe or the period after an initial.
EDGE, SPACE, JOINER, GLUE, ASSIGNMENT, STOP, LINE, PAUSE = range(GAP_KINDS)

_SEPARATOR_CLASSES = [
    " \t\v\f",
    "\r\n",
    ":=",
    ".!?",
    "-'",
    '"`',
    "#$%&()*+,/;<>@[\\]^_{|}~",
]
_BLANK, _BREAK, _ASSIGNING, _CLOSING, _JOINING, _QUOTING, _SYMBOL = (
    1 << n for n in range(7)
)
_SEPARATOR_BITS = np.array(
    [
        sum(1 << n for n, chars in enumerate(_SEPARATOR_CLASSES) if chr(byte) in chars)
        for byte in range(256)
    ],
    np.uint8,
)

# Word shape families. A phrase takes the highest-numbered family among its tokens.
_EVERYDAY, _LOWER, _HEADING, _CAPITAL, _NUMBER, _CODE = range(1, 7)
# Word kinds for skip edges, reflecting how informative a repeated occurrence is.
_DISTINCT, _PLAIN, _COMMON, _FRAGMENT = range(WORD_KINDS)
# Shape rules as (regex, common words only, family, word kind). The first matching rule applies.
_WORD_SHAPES = [
    ("|".join(NAME_PARTICLES), False, _EVERYDAY, _COMMON),
    (r"\p{Lu}", False, _CAPITAL, _FRAGMENT),
    (r"[0-9]{1,4}", False, _NUMBER, _FRAGMENT),
    (r"[0-9]+", False, _NUMBER, _DISTINCT),
    (r".?.?[0-9].?.?", False, _CODE, _FRAGMENT),
    (r".*[0-9].*", False, _CODE, _DISTINCT),
    (r"\p{Lu}.*", True, _HEADING, _COMMON),
    (r".*", True, _EVERYDAY, _COMMON),
    (r"\p{Lu}+", False, _CAPITAL, _DISTINCT),
    (r"\p{Lu}\P{Lu}*", False, _CAPITAL, _DISTINCT),
    (r".*\p{Lu}.*", False, _CAPITAL, _DISTINCT),
    (r"..?", False, _LOWER, _FRAGMENT),
    (r".*", False, _LOWER, _PLAIN),
]
_PARTICLE, _INITIAL, _ORDINARY = 0, 1, 7
_FAMILIES, _WORD_KINDS = np.array([shape[2:] for shape in _WORD_SHAPES]).T

# Each template combines token attributes at offsets from an anchor: the token itself, or the first
# or last token of its phrase. A token's gap is the one preceding it.
_FEATURE_TEMPLATES = [
    ("token", [("word", 0)]),
    ("token", [("shape", 0), ("gap", 0)]),
    ("token", [("shape", -1), ("gap", 0), ("shape", 0)]),
    ("token", [("shape", 0), ("gap", 1), ("shape", 1)]),
    ("first", [("family", 0), ("length", 0)]),
    ("first", [("word", -1), ("gap", 0)]),
    ("first", [("word", -1), ("family", 0)]),
    ("first", [("word", -2), ("word", -1), ("gap", 0)]),
    ("first", [("word", -2), ("gap", -1), ("family", -1), ("gap", 0), ("family", 0)]),
    ("first", [("word", -3), ("word", -2), ("family", -1), ("gap", 0), ("family", 0)]),
    ("last", [("family", 0), ("gap", 1), ("word", 1)]),
]
_MARGIN, _LONG_PHRASE = 3, 7


@dataclass(frozen=True)
class TokenizedBatch:
    """The featurized ``tokens`` of a batch of texts, with their offsets in ``words``."""

    tokens: Tokens
    words: TokenizedTexts


def tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, ALPHANUMERIC, wide_punctuation=True)


def extract_token_features(texts: pa.Array, common_words: pa.Array) -> TokenizedBatch:
    """Extract CRF features for every token. ``common_words`` must be lowercase."""
    words = tokenize(texts)
    codes = words.codes.astype(np.intp)
    rows = words.rows
    lower_vocab = pc.utf8_lower(words.vocabulary)
    shapes = _classify_word_shapes(
        words.vocabulary, pc.is_in(lower_vocab, common_words)
    )[codes]
    gaps = _compute_gap_kinds(texts, words, shapes)
    word_hashes = hash_strings(lower_vocab)[codes]
    shapes[_find_non_name_particles(shapes, gaps)] = _ORDINARY
    phrase_starts = _find_phrase_starts(shapes, gaps)
    lengths = np.diff(phrase_starts, append=len(codes))
    attributes = {
        "word": word_hashes,
        "shape": shapes + 1,
        "gap": gaps,
        "family": np.maximum.reduceat(_FAMILIES[shapes], phrase_starts).repeat(lengths),
        "length": np.minimum(lengths, _LONG_PHRASE).repeat(lengths),
    }

    # Pad between texts so that context features do not cross document boundaries.
    positions = np.arange(len(rows)) + _MARGIN * rows
    size = len(rows) + _MARGIN * len(texts)
    for name, values in attributes.items():
        attributes[name] = np.zeros(size + 2 * _MARGIN, np.uint64)
        attributes[name][positions + _MARGIN] = values
    phrase_bounds = {
        "first": positions[phrase_starts],
        "last": positions[phrase_starts + lengths - 1],
    }
    anchors = {"token": positions} | {
        name: pos.repeat(lengths) for name, pos in phrase_bounds.items()
    }

    def hash_feature(
        template_id: int, anchor: str, parts: list[tuple[str, int]]
    ) -> np.ndarray:
        hashes = np.full(size, template_id + 1, np.uint64)
        for name, offset in parts:
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += attributes[name][_MARGIN + offset :][:size]
        return hashes[anchors[anchor]]

    features = [
        hash_feature(template_id, *template)
        for template_id, template in enumerate(_FEATURE_TEMPLATES)
    ]
    return TokenizedBatch(
        Tokens(
            features,
            gaps,
            _WORD_KINDS[shapes],
            combine_hashes(word_hashes, rows),
            codes,
        ),
        words,
    )


def _find_non_name_particles(shapes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Flag particles outside names. Only the first two after a capitalized word can be in one."""
    is_particle = shapes == _PARTICLE
    is_first_particle = (
        is_particle & (gaps == SPACE) & np.roll(_FAMILIES[shapes] == _CAPITAL, 1)
    )
    return (
        is_particle
        & ~is_first_particle
        & ~((gaps == SPACE) & np.roll(is_first_particle, 1))
    )


def _find_phrase_starts(shapes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    families = _FAMILIES[shapes]
    is_name_part = (families == _CAPITAL) | (shapes == _PARTICLE)
    is_numeric = families >= _NUMBER
    matches_previous = is_name_part & np.roll(is_name_part, 1) | is_numeric & np.roll(
        is_numeric, 1
    )
    return np.flatnonzero(
        (gaps != JOINER) & (gaps != GLUE) & ~(matches_previous & (gaps == SPACE))
    )


def _classify_word_shapes(vocabulary: pa.Array, is_common: pa.Array) -> np.ndarray:
    def match_shape(pattern: str, common_only: bool) -> np.ndarray:
        matches = pc.match_substring_regex(vocabulary, f"^(?:{pattern})$")
        return np.asarray(pc.and_(matches, is_common) if common_only else matches)

    return np.select(
        [match_shape(*shape[:2]) for shape in _WORD_SHAPES], range(len(_WORD_SHAPES))
    )


def _classify_gap(mask: int) -> int:
    if mask & _ASSIGNING:
        return ASSIGNMENT
    if mask & _BREAK:
        return LINE
    if not mask & (_BLANK | _QUOTING):
        return GLUE if mask & (_CLOSING | _SYMBOL) else JOINER
    if mask & _CLOSING:
        return STOP
    return SPACE if mask == _BLANK else PAUSE


_GAP_KIND_BY_MASK = np.array(
    [_classify_gap(mask) for mask in range(1 << len(_SEPARATOR_CLASSES))]
)


def _compute_gap_kinds(
    texts: pa.Array, words: TokenizedTexts, shapes: np.ndarray
) -> np.ndarray:
    data = get_text_buffers(texts)[0]
    separator_masks = _SEPARATOR_BITS[data]
    separator_masks[unicode_punctuation_mask(data)] = _JOINING
    trailing_gaps = _GAP_KIND_BY_MASK[
        np.bitwise_or.reduceat(separator_masks, words.starts)
    ]
    gaps = np.roll(
        np.where((trailing_gaps == STOP) & (shapes == _INITIAL), JOINER, trailing_gaps),
        1,
    )
    gaps[words.bounds[:-1][words.counts > 0]] = EDGE
    return gaps
