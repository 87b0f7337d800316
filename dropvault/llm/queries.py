"""Corpus jobs over a folder of Parquet tables: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each job returns one row per document or page. Most are reports that replace long outputs with their SHA-256 digests.
The last two return the documents themselves, with cleaned texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from dropvault.llm import bpe
from dropvault.llm.decontamination import measure_contamination, build_temp_index
from dropvault.llm.exact_dedup import exact_duplicates
from dropvault.llm.frames import normalize_whitespace
from dropvault.llm.jaccard_join import similarity_groups
from dropvault.llm.pii import detect_pii, fit_span_model, redact
from dropvault.llm.pii_patterns import PATTERN_KINDS
from dropvault.llm.quality import QualityModel, fit_quality_model, score_quality
from dropvault.llm.substring_dedup import remove_repeated_passages
from dropvault.llm.token_counts import TokenCounter, count_tokens
from dropvault.llm.url_filter import (
    apply_url_rules,
    extract_page_links,
    create_rule_table,
)
from dropvault.llm.wrappers import extract_main_text
from dropvault.session import create_scratch_folder

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a row is in the holdout set: the third of ids whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the classifier on the positive ``labels`` outside the holdout set. Negative labels are not used."""
    return fit_quality_model(docs, labels.where((col("quality") == 1) & ~is_held_out()))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles have a Jaccard similarity of at least 0.85."""
    return similarity_groups(
        read_table(spark, folder, "documents"), width=4, similarity=0.85
    ).drop("text_hash")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and identify the one to keep."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop("text_hash")


def url_verdicts(
    spark: SparkSession,
    folder: str,
    rules: str | None = None,
    redirects: str | None = None,
) -> DataFrame:
    """Allow or block each page by applying the rules to its URL and aliases.

    ``rules`` is an optional Parquet path that overrides ``URL_RULES``. ``redirects`` is an optional Parquet path of
    crawler redirects, added to the page links. See ``create_rule_table`` and ``apply_url_rules`` for their schemas.
    """
    pages = read_table(spark, folder, "pages")
    links = extract_page_links(pages)
    if redirects:
        links = links.union(spark.read.parquet(redirects).select("source", "target"))
    rules_df = (
        spark.read.parquet(rules) if rules else create_rule_table(spark, URL_RULES)
    )
    return apply_url_rules(pages.select("page_id", "url"), rules_df, links).drop("url")


def encoding_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(
        resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir)
    )
    return bpe.round_trip(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    cache: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens and flag documents that exceed the context length. Creates a new ``cache`` if none is given."""
    counter = TokenCounter(
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir), ignores_spacing=True
    )
    cache = cache or create_scratch_folder(spark, "counts").path
    counts = count_tokens(read_table(spark, folder, "documents"), counter, cache)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing its host's template and other boilerplate."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality and flag those in the holdout set."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(
        docs, train_quality_classifier(docs, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matching items."""
    contamination = measure_contamination(
        build_temp_index(read_table(spark, folder, "documents")),
        read_table(spark, folder, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier ones, with a digest of the remaining text."""
    normalized_text = normalize_whitespace(col("kept_text"))
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document. The counts and digest cover only pattern matches; ``spans`` lists all detections."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, folder, "documents")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return detect_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id`` and ``text``, removing passages that occur in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", col("kept_text").alias("text"))


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id`` and ``text``, replacing all detected PII with placeholders."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return redact(detect_pii(docs, fit_span_model(docs)))
