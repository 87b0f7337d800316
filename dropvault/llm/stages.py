"""Checkpoint pipeline stages to a persistent folder, so an interrupted run resumes after its last completed stage.

Each stage attempt writes its own table, which is committed only once the journal records it. A partially written
table is therefore never read, and nothing has to be overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from dropvault.llm.frames import eager_shuffle_cleanup
from dropvault.llm.queries import read_table
from dropvault.operators.joins import union_all
from dropvault.storage import Folder, Journal

INPUT_TABLES = ("documents", "labels", "benchmark")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's result: the name of its Parquet ``table`` in the output folder and the number of ``rows`` written."""

    stage: str
    table: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> list[StageResult]:
    """Run the named ``stages`` on the ``documents`` in ``corpus_dir``, skipping those completed in ``output_dir``.

    Raises ``ValueError`` if ``output_dir`` holds a run with different stages, or if the input files have changed.
    """
    folder = Folder(spark, output_dir)
    fingerprint = _fingerprint_inputs(spark, corpus_dir)
    journal = Journal(folder / "progress")
    state = journal.latest() or {"inputs": fingerprint, "finished": []}
    finished = [StageResult(**entry) for entry in state["finished"]]
    expected = [name for name, _ in stages[: len(finished)]]
    if (
        state["inputs"] != fingerprint
        or [entry.stage for entry in finished] != expected
    ):
        raise ValueError(
            f"{output_dir} holds a run over other inputs or stages; name a new folder"
        )

    for name, stage in stages[len(finished) :]:
        if finished:
            docs = spark.read.parquet((folder / finished[-1].table).path)
        else:
            docs = read_table(spark, corpus_dir, "documents")
        output_df = stage(spark, docs, corpus_dir)
        table = f"{name}-{uuid.uuid4().hex}"
        with eager_shuffle_cleanup(spark):
            output_df.write.parquet((folder / table).path)
        finished.append(
            StageResult(name, table, spark.read.parquet((folder / table).path).count())
        )
        journal.add(
            {"inputs": fingerprint, "finished": [entry._asdict() for entry in finished]}
        )
    return finished


def _fingerprint_inputs(spark: SparkSession, corpus_dir: str) -> int | None:
    """Hash the paths, sizes and modification times of all input files that contain rows."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    file_hashes = union_all(
        read_table(spark, corpus_dir, name).select(file_hash) for name in INPUT_TABLES
    )
    return file_hashes.distinct().agg(bit_xor("file")).first()[0]
