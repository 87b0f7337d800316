"""Tests for token encoding and counting, using the tokenizer libraries as references."""

from __future__ import annotations

import base64
import pickle
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dropvault.llm import bpe, queries, token_counts
from dropvault.llm.frames import normalize_whitespace
from dropvault.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_VOCABULARY,
    resolve_tokenizer_path,
)
from dropvault.llm.token_counts import TokenCounter, read_cached_counts, count_tokens
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    build_edge_case_texts,
    to_multiset,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(resolve_tokenizer_path(TRAINING_VOCABULARY))


@pytest.fixture(scope="module")
def library_ids():
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(TRAINING_VOCABULARY)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), bpe.TOKEN_ID_DTYPE
    )


@pytest.fixture(scope="module")
def library_count():
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_corpus_encoding_matches_tiktoken_and_round_trips(
    spark, corpus, corpus_texts, library_ids
):
    expected = [
        (doc_id, len(ids := library_ids(text)), sha256(ids.tobytes()), sha256(text))
        for doc_id, text in corpus_texts
    ]
    assert to_multiset(queries.encoding_round_trip(spark, corpus)) == Counter(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("ae't s\n1é語!", max_size=60), min_size=1, max_size=4)
)
def test_arbitrary_text_encoding_matches_tiktoken(vocabulary, library_ids, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        library_ids(text).tolist() for text in texts
    ]
    assert vocabulary.decode(ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]


def test_unicode_pretokenization_matches_tiktoken(vocabulary, library_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x40000, 17),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert np.array_equal(vocabulary.encode(pa.array([text]))[0], library_ids(text))


@pytest.mark.parametrize("length", [33, 1023, 1024, 1025, 20_000])
def test_bpe_merges_leftmost_first_at_any_piece_length(vocabulary, library_ids, length):
    for text in (
        "a" * length,
        " " * length,
        generate_text(0, length).replace(" ", "")[:length],
    ):
        assert (
            vocabulary.encode(pa.array([text]))[0].tolist()
            == library_ids(text).tolist()
        )


def test_decode_rejects_unknown_token_id(vocabulary):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(np.array([10**6], bpe.TOKEN_ID_DTYPE), np.array([0, 1]))


@pytest.mark.parametrize(
    "rows", [build_edge_case_texts(), []], ids=["awkward", "empty"]
)
def test_encode_decode_round_trip_preserves_rows(spark, vocabulary, library_ids, rows):
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    expected = [
        (doc_id, len(library_ids(text)), (text or "").encode(), "mine")
        for doc_id, text in rows
    ]
    assert to_multiset(decoded_df, "doc_id", "n_tokens", "decoded", "size") == Counter(
        expected
    )


def test_corpus_token_counts_match_reference_tokenizer(
    spark, corpus, corpus_texts, library_count
):
    expected = [
        (doc_id, len(text.encode()), count := library_count(text), count > 2048)
        for doc_id, text in corpus_texts
    ]
    assert to_multiset(queries.token_counts(spark, corpus)) == Counter(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, library_count
):
    counter = TokenCounter(
        resolve_tokenizer_path(COUNTING_TOKENIZER), ignores_spacing=True
    )
    cache_dir = str(tmp_path)
    assert count_tokens(documents(spark, []), counter, cache_dir).collect() == []
    cache_sizes = []
    for rows in (
        build_edge_case_texts(),
        [(1, "One\n"), (2, "brand new"), (3, " brand \t new")],
        [(4, "brand new")],
    ):
        expected = [
            (doc_id, len((text or "").encode()), library_count(text))
            for doc_id, text in rows
        ]
        assert to_multiset(
            count_tokens(documents(spark, rows), counter, cache_dir),
            "doc_id",
            "n_bytes",
            "n_tokens",
        ) == Counter(expected)
        cache_sizes.append(read_cached_counts(spark, counter, cache_dir).count())
    assert cache_sizes == [11, 12, 12]


def test_normalize_whitespace_collapses_ascii_whitespace(spark):
    rows = list(enumerate(map("".join, product("a \t\n\x0b\x0c\r\xa0", repeat=4))))
    normalized_df = documents(spark, rows).select(
        "doc_id", normalize_whitespace(col("text"))
    )
    assert to_multiset(normalized_df) == Counter(
        (doc_id, b" ".join(text.encode().split()).decode()) for doc_id, text in rows
    )


def test_cached_counts_are_isolated_per_tokenizer(spark, tmp_path):
    rows = [
        (1, "Some  spaced\ntext."),
        (2, "Some spaced text."),
        (3, None),
    ]
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    count_tokens(
        documents(spark, rows),
        TokenCounter(resolve_tokenizer_path(COUNTING_TOKENIZER)),
        str(tmp_path),
    )
    counts_df = count_tokens(
        documents(spark, rows), TokenCounter(model_path), str(tmp_path)
    )
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert to_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(model.encode(text or ""))) for doc_id, text in rows
    )


def test_reused_worker_encodes_only_uncached_and_oversized_words(
    monkeypatch, library_count
):
    pickled_counter = pickle.dumps(
        TokenCounter(resolve_tokenizer_path(COUNTING_TOKENIZER), ignores_spacing=True)
    )
    long_word = "ab" * token_counts.MAX_CACHED_WORD_LENGTH
    encoded_words = []
    pickle.loads(pickled_counter).count(pa.array([f"seen before {long_word}"]))

    def count_tokens_spy(words: list[str]) -> list[int]:
        encoded_words.extend(words)
        return list(map(library_count, words))

    monkeypatch.setattr(token_counts, "_loaded", lambda *_: count_tokens_spy)
    text = f"unheardof {long_word} seen before"
    assert list(pickle.loads(pickled_counter).count(pa.array([text]))) == [
        library_count(text)
    ]
    assert encoded_words == ["unheardof", long_word]


def test_ignores_spacing_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="does not ignore spacing"):
        TokenCounter(resolve_tokenizer_path("byte_bpe_50k.json"), ignores_spacing=True)
