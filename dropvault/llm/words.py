"""Vectorised word splitting and word sequence hashing for batches of texts.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dropvault.llm.batches import sizes_to_offsets

# Odd 64-bit constants from SplitMix64: its increment, and the two multipliers of its finalizer.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order as a dictionary-encoded array, with per-text offsets. Null texts have no words."""
    split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split_texts.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = sizes_to_offsets(non_empty)[
        sizes_to_offsets(pc.list_value_length(split_texts).to_numpy())
    ]
    return words.filter(non_empty).dictionary_encode(), offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts like ``split_words``, but return a 64-bit hash in place of each word."""
    words, offsets = split_words(texts)
    distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[words.indices.to_numpy()], offsets


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a pseudo-random permutation of the 64-bit integers. Each seed gives a different permutation."""
    values = values + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def rabin_karp(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Return the polynomial hash, modulo 2^64, of each ``tokens[start:end]``, in constant time per window.

    The rolling hash is computed as the difference of two prefix sums, divided by a power of the base.
    """
    powers = np.full(len(tokens), base, np.uint64).cumprod()
    inverse_powers = np.full(len(tokens), pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), (tokens * powers).cumsum()))
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
