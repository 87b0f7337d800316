"""Prepare raw documents for training: quality filtering, exact and near deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last return
``documents`` rows unmodified. The first stage drops null and empty texts, and the second drops duplicate rows.
Every stage supports null ids, very long texts, empty input and extra columns with any name.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dropvault.llm import bpe
from dropvault.llm.decontamination import drop_contaminated
from dropvault.llm.exact_dedup import drop_exact_duplicates
from dropvault.llm.frames import materialize
from dropvault.llm.jaccard_join import drop_near_duplicates
from dropvault.llm.quality import drop_low_quality
from dropvault.llm.queries import (
    TRAINING_VOCABULARY,
    train_quality_classifier,
    read_table,
    resolve_tokenizer_path,
)
from dropvault.llm.stages import run_stages
from dropvault.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    return drop_low_quality(
        docs, train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster (Jaccard threshold 0.8 on five-word shingles). Texts with no words are kept."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``, overwriting them if present. Null text has no tokens."""
    return bpe.encode(
        docs, bpe.Vocabulary.from_file(resolve_tokenizer_path(TRAINING_VOCABULARY))
    ).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("ngram_jaccard_join", dedup_near),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline, saving each stage's output and printing its row count. Rerun to resume an interrupted run."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="folder for each stage's Parquet table"
    )
    args = parser.parse_args(arguments)
    for stage, table, row_count in run_stages(
        build_session("corpus-pipeline"), STAGES, args.corpus, args.output
    ):
        print(f"{stage}: {row_count} documents in {args.output}/{table}")


if __name__ == "__main__":
    main()
