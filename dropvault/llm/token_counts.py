"""Cached token counting, so that a tokenizer never encodes the same content twice.

The cache has one Parquet table per tokenizer digest, mapping the hash of normalised content to its token count. It is
append-only and each row is valid independently, so interrupted, retried and concurrent appends are all safe.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, octet_length, sha2, unhex

from dropvault.llm.batches import sizes_to_offsets
from dropvault.llm.frames import (
    normalize_whitespace,
    temp_column_name,
    materialize,
    with_arrow_columns,
)
from dropvault.llm.words import split_words
from dropvault.operators.joins import lookup
from dropvault.session import to_ddl, create_empty_df
from dropvault.storage import Folder

TOKENIZER_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Limits for the per-worker word cache (the size limit is approximate). Uncached words are encoded on demand.
MAX_CACHED_WORDS = 750_000
MAX_CACHED_WORD_LENGTH = 64

_CACHE_COLUMNS = {"content": "binary", "n_tokens": "bigint"}
_SPACING_PROBE = " It's  a\ttest,\n\nof 12 3\x0bgaps\x0c.\r\n"


class TokenCounter:
    """Counts tokens using a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    No special tokens are added, and truncation and padding are disabled.

    Set ``ignores_spacing`` if the tokenizer discards whitespace and no token spans it. Texts that differ only in
    whitespace then share a cache entry, and each worker encodes a distinct word once. The setting is checked against
    a probe string.
    """

    def __init__(self, path: str, ignores_spacing: bool = False):
        if Path(path).suffix not in TOKENIZER_LIBRARIES:
            raise ValueError(
                f"{path}: a tokenizer file ends in {' or '.join(TOKENIZER_LIBRARIES)}"
            )
        self.library = TOKENIZER_LIBRARIES[Path(path).suffix]
        self.definition = Path(path).read_bytes()
        self.ignores_spacing = ignores_spacing
        if ignores_spacing:
            total, *word_counts = _loaded(self.library, self.definition)(
                [_SPACING_PROBE, *_SPACING_PROBE.split()]
            )
            if total != sum(word_counts):
                raise ValueError(f"{path} does not ignore spacing")

    @property
    def digest(self) -> str:
        """A hash of everything that can affect a count: the tokenizer file, library version and normalisation."""
        config = f"{self.library} {version(self.library)} ignores_spacing={self.ignores_spacing}\n"
        return hashlib.sha256(config.encode() + self.definition).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Normalise text without changing its token count. Case is kept because special tokens are case-sensitive."""
        text = coalesce(text.cast("string"), lit(""))
        return normalize_whitespace(text) if self.ignores_spacing else text

    def count(self, texts: pa.Array) -> Sequence[int]:
        """Return the token count of each text."""
        count_batch = _loaded(self.library, self.definition)
        if not self.ignores_spacing:
            return count_batch(texts.to_pylist())
        word_cache = _get_word_cache(self.definition)
        if len(word_cache) > MAX_CACHED_WORDS:
            word_cache.clear()
        words, offsets = split_words(texts)
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [word_cache.get(word, -1) for word in distinct_words], np.int64
        )
        new_words = distinct_words[counts < 0].tolist()
        counts[counts < 0] = new_counts = count_batch(new_words)
        word_cache.update(
            (word, n)
            for word, n in zip(new_words, new_counts)
            if len(word) <= MAX_CACHED_WORD_LENGTH
        )
        return np.diff(sizes_to_offsets(counts[words.indices.to_numpy()])[offsets])


def count_tokens(docs: DataFrame, counter: TokenCounter, cache: str) -> DataFrame:
    """Add or replace the ``n_bytes`` (UTF-8) and ``n_tokens`` columns, computed from ``text``.

    Content missing from the ``cache`` directory is deduplicated, encoded once and its counts appended to the cache.
    Null text is treated as empty and no text is truncated. Each input row produces exactly one output row, regardless
    of its other columns.
    """
    spark = docs.sparkSession
    text = col("text").cast("string")
    # Make the hash non-nullable; otherwise Spark recomputes it for a null filter before each join.
    content_hash = coalesce(unhex(sha2(counter.normalised(text), 256)), lit(b""))
    hashed = docs.select(
        content_hash.alias("content"), coalesce(text, lit("")).alias("text")
    )

    cache_keys = hashed.select("content").distinct()
    misses = materialize(
        cache_keys.join(
            read_cached_counts(spark, counter, cache), "content", "left_anti"
        ),
        "misses",
    )
    if not misses.isEmpty():
        # If the misses can be broadcast, Spark pushes this join below the aggregation and shuffles only those rows.
        texts = (
            hashed.groupBy("content")
            .agg(first("text").alias("text"))
            .join(misses, "content", "left_semi")
        )
        new_counts = with_arrow_columns(
            texts, [col("text")], "n_tokens long", lambda batch: [counter.count(batch)]
        )
        new_counts.select(*_CACHE_COLUMNS).write.mode("append").parquet(
            _table(spark, counter, cache).path
        )

    key_col = temp_column_name()
    count_col = temp_column_name()
    counts = (
        read_cached_counts(spark, counter, cache)
        .groupBy("content")
        .agg(F.max("n_tokens"))
        .toDF(key_col, count_col)
    )
    keyed = docs.withColumns(
        {
            key_col: content_hash,
            "n_bytes": coalesce(octet_length(text), lit(0)).cast("long"),
        }
    )
    return (
        lookup(keyed, counts, [key_col])
        .withColumn("n_tokens", col(count_col))
        .drop(key_col, count_col)
    )


def read_cached_counts(
    spark: SparkSession, counter: TokenCounter, cache: str
) -> DataFrame:
    """Read this tokenizer's cache entries: the ``content`` hash and ``n_tokens``."""
    table = _table(spark, counter, cache)
    if not table.matches():
        return create_empty_df(spark, _CACHE_COLUMNS)
    return spark.read.schema(to_ddl(_CACHE_COLUMNS)).parquet(table.path)


@lru_cache(maxsize=2)
def _loaded(library: str, definition: bytes) -> Callable[[list[str]], list[int]]:
    """Load a tokenizer and return its counting function. Spark reuses Python workers, so it is cached across tasks."""
    if library == "sentencepiece":
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda texts: [len(model.encode(text)) for text in texts]
    # Disable tokenizer parallelism by default, since each task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(
        map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    )


@lru_cache(maxsize=2)
def _get_word_cache(definition: bytes) -> dict[str, int]:
    """Return a tokenizer's cache of per-word token counts, shared by all tasks on this worker."""
    return {}


def _table(spark: SparkSession, counter: TokenCounter, cache: str) -> Folder:
    return Folder(spark, cache) / f"tokenizer={counter.digest}"
