"""Count the tokens a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character. A Viterbi pass
then tracks only the best score and the number of pieces on that path, with no backpointers. The
rules match the public unigram encoders: ties go to the piece that starts earliest, an unknown
character scores ten below the rarest piece, and unknown characters become one token per run, or one
per byte if the vocabulary has byte fallback.

A vocabulary trained with byte-pair encoding (BPE) uses ranks as scores, and its encoder does not
follow the best-scoring path. The BPE path is the only one on which no two adjacent pieces would be
merged differently, so a second pass over the same matches counts it exactly.

Each row is counted independently over its full text, and empty input yields empty output.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgersift.llm.frames import valid_utf8_text

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 64
# A word's unigram and BPE counts are packed into one integer in this base, so one sum totals both.
_BASE = 1 << 32

Splitter = Callable[[str], list[str]]


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and scores. ``splitter`` builds the normalizing pre-tokenizer function."""

    scores: Mapping[str, float]
    byte_fallback: bool
    splitter: Callable[[], Splitter]


def load_vocabulary(path: str) -> UnigramVocabulary:
    """Read a SentencePiece ``.model`` or a unigram ``tokenizer.json`` from a local file.

    A SentencePiece file gives its pieces and scores, whichever way it was trained.
    """
    content = Path(path).read_bytes()
    return (
        _parse_tokenizer_json(content.decode())
        if path.endswith(".json")
        else _parse_sentencepiece_model(content)
    )


def count_tokens(
    documents: DataFrame, vocabulary: UnigramVocabulary, merges: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and, if ``merges`` is set, ``n_merge_tokens``, without a shuffle.

    Existing columns with these names are replaced. Each row's full text is counted independently.
    Null and empty texts have zero tokens, and no BOS or EOS tokens are added.
    """

    @arrow_udf("array<long>")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary, merges)
        for texts in batches:
            yield pa.array(
                [counter.count(text.as_py()) for text in texts], pa.list_(pa.int64())
            )

    counts = token_counts(valid_utf8_text())
    names = ["n_tokens", "n_merge_tokens"][: 1 + merges]
    return documents.withColumns({name: counts[i] for i, name in enumerate(names)})


class _BoundedCache(dict):
    """A memoizing dict that does not cache long keys and clears itself when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(key) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = value
        return value


class TokenCounter:
    """Counts tokens for one vocabulary using an Aho-Corasick automaton and a bounded word cache."""

    def __init__(self, vocabulary: UnigramVocabulary, merges: bool = False):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._scores = vocabulary.scores
        self._merges = merges
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._split = vocabulary.splitter()
        self._bridges = {
            left + right for piece in self._scores for left, right in pairwise(piece)
        }
        self._counted, self._compatible = _BoundedCache(
            self._both_counts
        ), _BoundedCache(self._stay_apart)

    def count(self, text: str) -> tuple[int, int]:
        """Return the unigram and BPE token counts. The BPE count is 0 unless ``merges`` is set."""
        return divmod(sum(map(self._counted.__getitem__, self._split(text))), _BASE)

    def _both_counts(self, word: str) -> int:
        # Pieces rarely extend into trailing punctuation, and the bare word is often already cached.
        if len(word) > 1 and word[-1] in ".," and self._cuts_off_last(word):
            return self._counted[word[:-1]] + self._counted[word[-1]]
        edges = self._edges(word)
        bpe_count = self._merged(word, edges) if self._merges else 0
        return self._viterbi(word, edges) * _BASE + bpe_count

    def _cuts_off_last(self, word: str) -> bool:
        return (
            word[-2].isalpha()
            and word[-1] in self._alphabet
            and word[-2:] not in self._bridges
        )

    def _viterbi(self, word: str, edges: list) -> int:
        best_scores = [0.0] + [-inf] * len(word)
        counts = [0] * (len(word) + 1)
        unknown_ends = set()
        for last, (length, score) in edges:
            end = last + 1
            start = end - length
            path_score = best_scores[start] + (
                self._unknown_score if score is None else score
            )
            if path_score > best_scores[end]:
                best_scores[end], counts[end] = path_score, counts[start] + 1
                if score is None and self._byte_fallback:
                    counts[end] += len(word[last].encode()) - 1
                elif score is None:
                    counts[end] -= start in unknown_ends
                    unknown_ends.add(end)
        return counts[-1]

    def _merged(self, word: str, edges: list) -> int:
        last_pieces = [""] * (len(word) + 1)
        counts = [0] * (len(word) + 1)
        for last, (length, score) in edges:
            end = last + 1
            start = end - length
            if (
                not last_pieces[end]
                and self._compatible[last_pieces[start], word[start:end]]
            ):
                last_pieces[end], counts[end] = word[start:end], counts[start] + 1
                if score is None and self._byte_fallback:
                    counts[end] += len(word[last].encode()) - 1
                elif score is None:
                    counts[end] -= start > 0 and last_pieces[start] not in self._scores
        return counts[-1]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE-encoding the concatenated pair reproduces the same two pieces.

        Merges are applied highest score first, with ties going to the leftmost.
        """
        symbols = list("".join(pair))
        scores = self._scores
        merge_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i < len(merge_scores):
                merge_scores[i] = scores.get(symbols[i] + symbols[i + 1], -inf)
            if i:
                merge_scores[i - 1] = scores.get(symbols[i - 1] + symbols[i], -inf)
        return symbols == list(filter(None, pair))

    def _edges(self, word: str) -> list:
        """Return piece matches by end position, longest first. Unknown characters score None."""
        matches = list(self._automaton.iter(word))
        if self._alphabet.issuperset(word):
            return matches
        unknown = [
            (i, (1, None)) for i, char in enumerate(word) if char not in self._alphabet
        ]
        return sorted([*matches, *unknown], key=lambda edge: edge[0])


def _parse_sentencepiece_model(content: bytes) -> UnigramVocabulary:
    model = SentencePieceProcessor(model_proto=content)
    ids = range(model.get_piece_size())
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
    scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
    byte_fallback = any(map(model.is_byte, ids))
    word_pattern = re.compile(_build_segment_pattern(scores, byte_fallback))

    def build_splitter() -> Splitter:
        normalize = SentencePieceProcessor(model_proto=content).normalize
        return lambda text: word_pattern.findall(normalize(text))

    return UnigramVocabulary(scores, byte_fallback, build_splitter)


def _build_segment_pattern(scores: Mapping[str, float], byte_fallback: bool) -> str:
    """Build a regex that splits only at guaranteed token boundaries, so counts can be summed."""
    if SPACE_MARKER not in scores or any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
    ):
        return "(?s).+"
    if byte_fallback and not any("\n" in piece for piece in scores):
        return f"{SPACE_MARKER}+[^{SPACE_MARKER}\n]*|[^{SPACE_MARKER}\n]+|\n"
    return f"{SPACE_MARKER}+[^{SPACE_MARKER}]*|[^{SPACE_MARKER}]+"


def _parse_tokenizer_json(content: str) -> UnigramVocabulary:
    model = json.loads(content)["model"]
    if model.get("type") != "Unigram":
        raise ValueError(
            "a tokenizer.json must hold a unigram model, whose pieces have scores"
        )

    def build_splitter() -> Splitter:
        tokenizer = Tokenizer.from_str(content)
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer

        def split(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        return split

    return UnigramVocabulary(
        dict(model["vocab"]), model.get("byte_fallback", False), build_splitter
    )
