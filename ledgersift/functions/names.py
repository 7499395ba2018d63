"""Normalization and similarity metrics for personal and company names."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    concat,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    try_divide,
    upper,
    when,
)

from ledgersift.functions import ColumnLike
from ledgersift.functions.lists import evaluate_once

# Legal-form designators, treated as stop words because they do not identify a company.
LEGAL_FORMS = (
    "AG BHD BV CO COMPANY CORP CORPORATION GMBH INC INCORPORATED LIMITED LLC LLP LTD NV PLC PTE "
    "PTY SA SDN"
).split()

# Accented Latin letters and full-width ASCII forms.
_FOLDED_UNICODE_RANGES = (
    range(0x00C0, 0x0250),
    range(0x1E00, 0x1F00),
    range(0xFF10, 0xFF5B),
)
# Uppercase letters with a stroke, which have no Unicode decomposition.
_STROKED_LETTER_MAP = {"Ð": "D", "Đ": "D", "Ħ": "H", "Ł": "L", "Ø": "O"}

# Code points covering all decomposable characters; Hangul syllables decompose algorithmically.
_DECOMPOSABLE = range(0x80, 0x30000)
_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_TAILS = range(0x11A8, 0x11C3)


def _build_ascii_folding_map() -> dict[str, str]:
    letters = (
        chr(code_point) for block in _FOLDED_UNICODE_RANGES for code_point in block
    )
    base_chars = {
        letter: unicodedata.normalize("NFKD", letter)[0] for letter in letters
    }
    ascii_map = {
        letter: base
        for letter, base in base_chars.items()
        if base.isascii() and not base.islower()
    }
    return ascii_map | _STROKED_LETTER_MAP


_ASCII_FOLDING_MAP = _build_ascii_folding_map()


def normalize_exact_name(column: ColumnLike) -> Column:
    """Uppercase a name and normalize its whitespace, preserving accents and punctuation."""
    return trim(regexp_replace(upper(column), r"[ \t\r\n]+", " "))


def spelled_words(column: ColumnLike) -> Column:
    """Extract uppercase alphanumeric tokens after NFD decomposition and combining mark removal."""
    base_chars = _build_base_character_map()
    folded = translate(column, "".join(base_chars), "".join(base_chars.values()))
    without_marks = regexp_replace(folded, r"\p{M}", "")
    return regexp_extract_all(
        upper(evaluate_once(without_marks, _decompose_hangul)),
        lit(r"[\p{L}\p{Nd}]+"),
        0,
    )


@cache
def _build_base_character_map() -> dict[str, str]:
    """Map each decomposable character, excluding Hangul syllables, to its NFD base character."""
    characters = (
        chr(code_point) for code_point in _DECOMPOSABLE if code_point not in _SYLLABLES
    )
    base_chars = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    return {
        character: base for character, base in base_chars.items() if base != character
    }


def _decompose_hangul(text: Column) -> Column:
    leads, vowels, tails = (
        list(map(chr, block)) for block in (_LEADS, _VOWELS, _TAILS)
    )
    optional_tails = ["", *tails]

    def decompose_syllable(character: Column) -> Column:
        offset = F.ascii(character) - _SYLLABLES[0]
        lead_index = floor(offset / len(optional_tails) / len(vowels))
        lead_vowel_index = floor(offset / len(optional_tails))
        lookups = (
            (leads, lead_index),
            (vowels, lead_vowel_index % len(vowels)),
            (optional_tails, offset % len(optional_tails)),
        )
        jamo = concat(
            *(
                split(lit(",".join(jamo_table)), ",")[index]
                for jamo_table, index in lookups
            )
        )
        return when(offset.between(0, len(_SYLLABLES) - 1), jamo).otherwise(character)

    decomposed = array_join(transform(split(text, ""), decompose_syllable), "")
    return when(text.rlike(r"\p{InHangulSyllables}"), decomposed).otherwise(text)


def name_words(column: ColumnLike) -> Column:
    """Tokenize a party name into uppercase words, removing accents, punctuation and legal forms.

    Legal forms are kept if the name has no other words.
    """
    folded = translate(
        upper(column), "".join(_ASCII_FOLDING_MAP), "".join(_ASCII_FOLDING_MAP.values())
    )
    cleaned = regexp_replace(folded, r"[.'’\u0300-\u036F]", "")
    words = regexp_extract_all(cleaned, lit(r"[\p{L}\p{M}\p{N}]+"), 0)

    def drop_legal_forms(all_words: Column) -> Column:
        filtered_words = F.filter(
            all_words, lambda word: ~word.rlike(rf"\A(?:{'|'.join(LEGAL_FORMS)})\z")
        )
        return when(array_size(filtered_words) > 0, filtered_words).otherwise(all_words)

    return evaluate_once(words, drop_legal_forms)


def edit_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """Return ``1 - levenshtein / max_length``, or 0 if either string is null or both are empty."""
    max_length = greatest(length(left), length(right))
    return coalesce(1 - try_divide(levenshtein(left, right), max_length), lit(0.0))


def jaccard_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the Jaccard index of two token arrays, or 0 if either is null."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return coalesce(try_divide(array_size(intersection), array_size(union)), lit(0.0))
