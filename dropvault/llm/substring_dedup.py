"""Substring deduplication: remove passages that already occur in an earlier document.

Every fixed-size window of words gets two Rabin-Karp hashes. One selects the bucket in which Spark counts the window's
documents, and the other identifies the window within that bucket. Bucket size is constant as the corpus grows, so the
collision probability per window stays near 10^-13. Duplicate windows are then merged into maximal intervals, which are
removed from the text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dropvault.llm.batches import (
    sizes_to_offsets,
    positions_in_list,
    parent_indices,
    unpack_lists,
)
from dropvault.llm.frames import (
    select_hashed_texts,
    temp_column_name,
    with_arrow_columns,
)
from dropvault.llm.recurrence import find_shared_hashes
from dropvault.llm.words import MIX_MULTIPLIERS, hash_words, splitmix64, rabin_karp

WINDOW_WORDS = 50

_WORD_WITH_SPACE = re.compile(r"[ \t-\r]*[^ \t-\r]+[ \t-\r]*")
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from each ``text`` every window of words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, the ``removed`` word intervals (zero-based, end exclusive) and ``kept_text``, in
    which the remaining words keep their trailing whitespace. Matching is case-sensitive and uses the original input.

    Returns one row per input row, replacing input columns with these names. A null text is treated as empty, and a text
    shorter than the window is unchanged. Duplicates within a document, or between rows with the same id, are kept.
    Rows with a null id are excluded from matching: their text is unchanged and causes no removals from other rows.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")

    def hash_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, offsets = hash_words(texts)
        window_offsets = sizes_to_offsets(
            np.maximum(np.diff(offsets) - window_size + 1, 0)
        )
        rows = parent_indices(window_offsets)
        starts = offsets[rows] + positions_in_list(window_offsets)
        routing_keys = splitmix64(
            rabin_karp(words, starts, starts + window_size, MIX_MULTIPLIERS[0])
        )
        return rows, rabin_karp(words, starts, starts + window_size), routing_keys

    def remove_duplicate_windows(texts: pa.Array, packed_hashes: pa.Array) -> tuple:
        words, offsets = hash_words(texts)
        duplicate_hashes, hash_offsets = unpack_lists(packed_hashes, np.uint64)
        cleaned_texts = texts.fill_null("").to_pylist()
        removed = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            (np.diff(hash_offsets) > 0) & (np.diff(offsets) >= window_size)
        ):
            starts = np.arange(offsets[row + 1] - offsets[row] - window_size + 1)
            hashes = rabin_karp(
                words[offsets[row] : offsets[row + 1]], starts, starts + window_size
            )
            row_duplicates = duplicate_hashes[hash_offsets[row] : hash_offsets[row + 1]]
            is_duplicate = (
                row_duplicates[
                    np.searchsorted(row_duplicates, hashes) % len(row_duplicates)
                ]
                == hashes
            )
            removed[row] = merge_windows(starts[is_duplicate], window_size)
            cleaned_texts[row] = _remove_intervals(cleaned_texts[row], removed[row])
        return (
            np.diff(offsets),
            [sum(end - start for start, end in spans) for spans in removed],
            removed,
            cleaned_texts,
        )

    id_col = temp_column_name()
    hashes_col = temp_column_name()
    duplicates = find_shared_hashes(
        select_hashed_texts(docs), hash_windows, spare_first=True
    ).toDF(id_col, hashes_col)
    joined = docs.join(duplicates, col("doc_id") == col(id_col), "left")
    return with_arrow_columns(
        joined,
        [col("text").cast("string"), col(hashes_col)],
        _RESULT_SCHEMA,
        remove_duplicate_windows,
    ).drop(id_col, hashes_col)


def merge_windows(starts: np.ndarray, window_size: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into intervals. ``starts`` must be in ascending order."""
    if not len(starts):
        return []
    gaps = np.diff(starts) > window_size
    return list(
        zip(
            starts[np.r_[True, gaps]].tolist(),
            (starts[np.r_[gaps, True]] + window_size).tolist(),
        )
    )


def _remove_intervals(text: str, intervals: list[tuple[int, int]]) -> str:
    words = _WORD_WITH_SPACE.findall(text)
    bounds = [0, *(bound for interval in intervals for bound in interval), len(words)]
    return "".join(
        "".join(words[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    )
