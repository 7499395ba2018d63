from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from ledgersift.llm.queries import VOCABULARY_FILE, token_counts
from ledgersift.llm.token_counts import (
    TokenCounter,
    UnigramVocabulary,
    count_tokens,
    load_vocabulary,
)
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import get_executed_plan

SCORE_STRATEGY = st.integers(-4, -1).map(float)


def build_unigram_tokenizer(scores: dict[str, float], byte_fallback: bool) -> Tokenizer:
    byte_tokens = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)] * byte_fallback
    return Tokenizer(
        models.Unigram(
            [("<unk>", 0.0), *byte_tokens, *scores.items()], 0, byte_fallback
        )
    )


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoded_length(model_path):
    """Return a function that computes reference unigram and BPE token counts without chunking."""
    tokenizer = build_unigram_tokenizer(
        dict(load_vocabulary(model_path).scores), byte_fallback=True
    )
    model = SentencePieceProcessor(model_file=model_path)

    def count_reference_tokens(text: str | None) -> tuple[int, int]:
        return len(tokenizer.encode(model.normalize(text or ""))), len(
            model.encode(text or "")
        )

    return count_reference_tokens


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=3), SCORE_STRATEGY, min_size=1),
    st.text("aaabbé😀", max_size=14),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, text, byte_fallback
):
    counter = TokenCounter(UnigramVocabulary(scores, byte_fallback, lambda: str.split))
    assert counter.count(text)[0] == len(
        build_unigram_tokenizer(scores, byte_fallback).encode(text)
    )


def test_edge_case_counts_match_full_text_encoding(spark, model_path, encoded_length):
    texts = [
        None,
        "",
        " ",
        "a  b \n\n c\t",
        " " * 70,
        "ꙮ𓀀 梦",
        "x" * 50_000,
        generate_text(1, 20_000),
    ] * 2
    corpus = with_clashing_columns(documents(spark, enumerate(texts)))
    counts_df = count_tokens(corpus, load_vocabulary(model_path), merges=True)
    actual = [(row.n_tokens, row.n_merge_tokens) for row in sorted(counts_df.collect())]
    assert actual == list(map(encoded_length, texts))
    assert counts_df.columns == [*corpus.columns, "n_merge_tokens"]
    assert (
        count_tokens(documents(spark, []), load_vocabulary(model_path)).collect() == []
    )


def test_sample_corpus_matches_reference_tokenizer(spark, data_root, encoded_length):
    data_dir = data_root / "sf0.001"
    rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    counts_df = token_counts(spark, str(data_dir))
    expected = {(row["doc_id"], *encoded_length(row["text"])) for row in rows}
    assert set(map(tuple, counts_df.collect())) == expected
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and get_executed_plan(counts_df).count("token_counts(") == 1
    )


def test_load_vocabulary_uses_normalizer_from_tokenizer_file(tmp_path, model_path):
    tokenizer = build_unigram_tokenizer(
        {"▁": -2.0, "a": -2.0, "b": -2.0, "▁ab": -3.0}, byte_fallback=False
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        normalizers.Lowercase(),
        pre_tokenizers.Metaspace(),
    )
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert TokenCounter(load_vocabulary(path)).count("AB abb xyz")[0] == 5
    assert len(tokenizer.encode("AB abb xyz")) == 5
    with pytest.raises(ValueError, match="unigram"):
        load_vocabulary(str(Path(model_path).with_name("byte_bpe_50k.json")))
