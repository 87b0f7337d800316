"""Detect benchmark contamination in training documents using the positional index. No Python runs on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    when,
)

from dropvault.llm.frames import (
    broadcast_if_small,
    materialize_and_clean_up,
    select_doc_keys,
    scratch_path,
    materialize,
    drop_by_doc_keys,
)
from dropvault.llm.phrase_index import PhraseIndex, tokenize_words

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure the n-gram overlap between each indexed document and the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``contaminated`` and ``text_hash`` for each indexed row.

    Searches for every n-gram of ``ngram_size`` words in an item's ``text``, or the full text of a shorter item.
    ``n_hit`` counts the words covered by any match, and ``items`` lists the matched ``item_id``s as sorted strings.
    A document is contaminated if it has matches that cover at least ``threshold_percent`` of its words. ``slop`` also
    allows matches whose words are displaced by up to that many positions.

    Null texts have no words, and empty items never match. Each row is scored independently, even if its id is
    duplicated or null. Benchmark rows that share an ``item_id`` form one item; rows with a null ``item_id`` count
    towards ``n_hit`` but are omitted from ``items``.
    """
    ngrams = _extract_ngrams(benchmark, ngram_size)
    phrases = materialize(
        ngrams.select("words")
        .distinct()
        .withColumn("phrase", monotonically_increasing_id()),
        "phrases",
    )
    phrase_items = materialize(
        ngrams.join(phrases, "words").select("phrase", "item").distinct(), "sources"
    )
    matches = index.search(phrases, slop).join(
        broadcast_if_small(phrase_items), "phrase"
    )

    # To avoid double-counting overlaps, order matches by start and count only words past the running maximum end.
    doc_matches = index.documents().join(matches, "doc", "left")
    end = when(
        col("start").isNotNull(), least(col("start") + col("length"), col("n_words"))
    )
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hits = greatest(
        end - greatest("start", F.max(end).over(preceding_window), lit(0)), lit(0)
    )
    totals = (
        doc_matches.withColumn("added", new_hits)
        .groupBy("doc", "doc_id", "text_hash", "n_words")
        .agg(
            F.sum("added").alias("n_hit"),
            sort_array(collect_set("item")).alias("items"),
        )
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_percent * col("n_words")
    )
    return totals.select(
        "doc_id",
        "n_words",
        "n_hit",
        "items",
        is_contaminated.alias("contaminated"),
        "text_hash",
    )


def build_temp_index(docs: DataFrame) -> PhraseIndex:
    """Build an index of ``docs`` in the shared scratch folder, which lasts until the application ends."""
    return PhraseIndex.build(docs, scratch_path(docs.sparkSession, "index"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop contaminated rows from ``docs``, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        return select_doc_keys(
            measure_contamination(build_temp_index(docs), benchmark), "contaminated"
        )

    return drop_by_doc_keys(
        docs, materialize_and_clean_up(find_contaminated_keys, "contaminated")
    )


def _extract_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string").alias("item"),
        tokenize_words(col("text")).alias("words"),
    )
    start_positions = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    exploded = items.where(size("words") > 0).withColumn(
        "first", explode(start_positions)
    )
    return exploded.select(
        "item", F.slice("words", col("first"), ngram_size).alias("words")
    )
