"""A positional inverted index with phrase and proximity search, built entirely from DataFrame operations.

The index is partitioned by document: each task writes the postings of its own documents, sorted by term. Building it
requires no shuffle, and even the most frequent term is distributed as evenly as the corpus itself.

A search derives candidate start positions from the postings of each phrase's rarest term by subtracting the term's
offset in the phrase. Candidates are intersected with the postings of the second rarest term, then with those of the
other terms in the few remaining documents. Long posting lists of common terms are scanned but never fully shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Its term is its 64-bit hash,
which is several times faster to sort, store and join than a string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    first,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from dropvault.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    select_hashed_texts,
    materialize,
)
from dropvault.operators.joins import lookup

_SEPARATORS = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"
_SCHEMA = "term long, doc long, position int, document struct<doc_id: long, text_hash: long, n_words: long>"


def tokenize_words(text: Column) -> Column:
    """Split text into words, preserving case. Null text yields an empty array."""
    return array_remove(split(coalesce(text.cast("string"), lit("")), _SEPARATORS), "")


def to_index_term(word: Column) -> Column:
    """Lowercase and hash a word into its index term. ``lower`` is much faster, but only correct here for ASCII."""
    return xxhash64(
        when(octet_length(word) == length(word), lower(word)).otherwise(
            ascii_lower(word)
        )
    )


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index. Each indexed row has a surrogate key ``doc``, with metadata stored under the empty word."""

    entries: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PhraseIndex:
        """Index every word in the ``text`` column and write the index to the new directory ``path``."""
        tokenized = select_hashed_texts(docs).withColumn(
            "words", tokenize_words(col("text"))
        )
        metadata = struct(
            "doc_id", "text_hash", size("words").cast("long").alias("n_words")
        )
        with_metadata = tokenized.select(
            "words",
            monotonically_increasing_id().alias("doc"),
            metadata.alias("document"),
        )
        exploded_words = posexplode(concat(array(lit("")), "words")).alias(
            "place", "word"
        )
        entries = with_metadata.select("doc", "document", exploded_words).select(
            to_index_term(col("word")).alias("term"),
            "doc",
            (col("place") - 1).alias("position"),
            when(col("place") == 0, col("document")).alias("document"),
        )
        entries.sortWithinPartitions("term").write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc``, ``doc_id``, ``text_hash`` and ``n_words`` for each indexed row."""
        is_metadata = (col("term") == to_index_term(lit(""))) & (col("position") < 0)
        return self.entries.where(is_metadata).select("doc", "document.*")

    def postings(self, terms: DataFrame) -> DataFrame:
        """Return ``term``, ``doc`` and zero-based ``position`` for each occurrence of a ``term`` in ``terms``."""
        query_terms = broadcast_if_small(
            materialize(terms.select("term").distinct(), "terms")
        )
        return self.entries.select("term", "doc", "position").join(
            query_terms, "term", "left_semi"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for the ``words`` of each distinct ``phrase``.

        Returns ``phrase``, ``doc``, ``start`` and ``length`` for every match. A positive ``slop`` enables proximity
        search: with the rarest term as the anchor, every other term may be up to ``slop`` words before or after its
        expected position. An empty phrase matches nothing.
        """
        phrase_terms = phrases.select(
            "phrase",
            size("words").alias("length"),
            posexplode("words").alias("offset", "word"),
        )
        phrase_terms = phrase_terms.withColumn("term", to_index_term(col("word"))).drop(
            "word"
        )
        with_counts = lookup(
            phrase_terms, self.postings(phrase_terms).groupBy("term").count(), ["term"]
        )
        frequency_window = Window.partitionBy("phrase").orderBy(
            col("count").asc_nulls_first(), "offset"
        )
        ranked = with_counts.withColumns(
            {
                "rank": row_number().over(frequency_window),
                "least": first("count").over(frequency_window),
            }
        )
        phrase_terms = materialize(
            ranked.where(col("least") > 0).drop("count", "least"), "slots"
        )

        anchor_terms = phrase_terms.where("rank = 1")
        anchor_postings = self.postings(anchor_terms).join(
            broadcast_if_small(anchor_terms), "term"
        )
        candidates = anchor_postings.select(
            "phrase", "length", "doc", (col("position") - col("offset")).alias("start")
        )

        second_terms = phrase_terms.where("rank = 2")
        n_second_terms = least(col("length") - 1, lit(1))
        candidates = materialize(
            _intersect_postings(
                candidates,
                second_terms,
                self.postings(second_terms),
                n_second_terms,
                slop,
            ),
            "starts",
        )
        other_terms = phrase_terms.where("rank > 2")
        candidate_docs = broadcast_if_small(
            materialize(
                candidates.where("length > 2").select("doc").distinct(), "documents"
            )
        )
        other_postings = self.postings(other_terms).join(
            candidate_docs, "doc", "left_semi"
        )
        return _intersect_postings(
            candidates, other_terms, other_postings, col("length") - 2, slop
        ).select("phrase", "doc", "start", "length")


def _intersect_postings(
    candidates: DataFrame,
    phrase_terms: DataFrame,
    postings: DataFrame,
    n_required: Column,
    slop: int,
) -> DataFrame:
    """Keep the candidates for which all ``n_required`` terms occur within ``slop`` of their expected positions."""
    shifted_terms = phrase_terms.select(
        "phrase",
        "term",
        "offset",
        explode(sequence(lit(-slop), lit(slop))).alias("shift"),
    )
    probes = candidates.join(broadcast_if_small(shifted_terms), "phrase").withColumn(
        "position", expr("start + offset + shift")
    )
    matches = probes.join(postings, ["doc", "position", "term"], "left_semi")
    match_counts = matches.groupBy(*candidates.columns).agg(
        (count_distinct if slop else count)("offset").alias("filled")
    )
    return (
        match_counts.where(col("filled") == n_required)
        .drop("filled")
        .unionByName(candidates.where(n_required <= 0))
    )
