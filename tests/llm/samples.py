"""Small sample DataFrames for tests. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dropvault.session import create_small_df

# Column names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "count",
    "digest",
    "doc",
    "hashes",
    "n_tokens",
    "n_words",
    "score",
    "size",
    "spans",
    "text_hash",
    "a.`b",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        str(rng.randrange(vocabulary)).translate(
            str.maketrans(string.digits, "etaoinshrd")
        )
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def build_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank and very long texts, unusual characters, duplicates, and null or extreme IDs."""
    long_text = generate_text(1, 30_000)
    duplicate_text = generate_text(2, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "one"),
        (6, "ÄÖ İ \u212a ß"),
        (7, "äö İ k ß"),
        (
            8,
            "no\xa0break\u2003space\x1cfile\x85next \x00 \U0001f600 "
            "<|endoftext|> <|ENDOFTEXT|> e\u0301 \u0301 ΟΔΟΣ it's 'LL",
        ),
        (9, long_text),
        (10, f"  {long_text}\n\ntail "),
        (11, duplicate_text),
        (11, duplicate_text),
        (11, generate_text(3, 70)),
        (12, generate_text(3, 70)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), generate_text(4, 60)),
        (2**63 - 1, generate_text(4, 60)),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    return add_conflicting_columns(
        create_small_df(spark, rows, {"doc_id": "bigint", "text": "string"})
    )


def pages(spark: SparkSession, rows) -> DataFrame:
    return add_conflicting_columns(
        create_small_df(
            spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    rows = df.select(*(columns or ["*"])).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
