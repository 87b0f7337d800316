"""Text quality features that separate prose from spam, menus and other noise in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dropvault.llm.batches import parent_indices, run_start_mask, unpack_lists
from dropvault.llm.words import split_words

# Standard sentence punctuation. All other ASCII punctuation characters count as symbols.
PUNCTUATION = ".,;:?'\"()-"

NUM_FEATURES = 16


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``NUM_FEATURES`` features per text, computed over the full text.

    The features are, in order: the log word count (0 for a text with no words); the means of the word-level features;
    the ratios of consecutive duplicate words, duplicate words and duplicate bigrams; word frequency concentration;
    and line breaks per word.
    """
    words, offsets = split_words(texts)
    n_words = np.diff(offsets)
    row_ids = parent_indices(offsets)
    word_ids = words.indices.to_numpy().astype(np.int64)
    inv_n_words = 1 / np.maximum(n_words, 1)

    def mean_per_text(
        values: np.ndarray, group_ids: np.ndarray = row_ids
    ) -> np.ndarray:
        return np.bincount(group_ids, values, len(texts)) * inv_n_words

    # The keys sort by text first, so ``row_ids`` stays aligned with them after sorting.
    word_keys = row_ids * len(words.dictionary) + word_ids
    is_new_word = run_start_mask(np.sort(word_keys))
    prev_word_ids = np.where(run_start_mask(row_ids), word_ids, np.roll(word_ids, 1))
    is_new_bigram = run_start_mask(
        np.sort(word_keys * len(words.dictionary) + prev_word_ids)
    )
    word_freqs = np.diff(np.append(np.flatnonzero(is_new_word), len(row_ids)))
    n_newlines = pc.count_substring(texts.fill_null(""), "\n").to_numpy()

    return np.column_stack(
        [
            np.log1p(n_words),
            *(
                mean_per_text(feature[word_ids])
                for feature in _word_features(words.dictionary)
            ),
            mean_per_text(~run_start_mask(word_keys)),
            mean_per_text(~is_new_word),
            mean_per_text(~is_new_bigram),
            np.sqrt(
                mean_per_text(word_freqs * (word_freqs - 1), row_ids[is_new_word])
                * inv_n_words
            ),
            np.minimum(n_newlines * inv_n_words, 1),
        ]
    ).astype(np.float32)


def _word_features(words: pa.Array) -> list[np.ndarray]:
    """Return ten features in the range [0, 1] for each distinct word."""
    word_bytes, offsets = unpack_lists(words, np.uint8)

    def char_mask(characters: str, values: np.ndarray = word_bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(characters.encode()))[values]

    def any_per_word(mask: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(mask, offsets[:-1])

    lengths = pc.utf8_length(words).to_numpy()
    last_bytes = word_bytes[offsets[1:] - 1]
    return [
        np.minimum(lengths / 25, 1),
        lengths > 25,
        pc.utf8_is_upper(words).to_numpy(zero_copy_only=False) & (lengths > 2),
        pc.utf8_is_title(words).to_numpy(zero_copy_only=False),
        ~any_per_word(char_mask(string.ascii_letters) | (word_bytes > 127)),
        any_per_word(char_mask(string.digits)),
        any_per_word(char_mask(string.punctuation) & ~char_mask(PUNCTUATION)),
        char_mask(".?", last_bytes),
        char_mask(",;:", last_bytes),
        char_mask("!", last_bytes),
    ]
