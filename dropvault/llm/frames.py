"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    struct,
    translate,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dropvault.llm.batches import iter_chunk_slices
from dropvault.session import create_scratch_folder, session_setting
from dropvault.storage import Folder

BROADCAST_THRESHOLD_BYTES = 32 * 2**20

_SCRATCH_FOLDERS: ContextVar[list[Folder]] = ContextVar("scratch_folders")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes a write's shuffle files as soon as the write finishes."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new path in the shared scratch folder.

    Data written there lasts until the application or the enclosing ``materialize_and_clean_up`` call ends.
    """
    folder = create_scratch_folder(spark, label)
    _SCRATCH_FOLDERS.get([]).append(folder)
    return (folder / "table").path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch folder, where it survives executor loss, and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the optimizer size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with eager_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the small result of ``compute``, then delete the large intermediate scratch tables it created."""
    scratch_folders: list[Folder] = []
    context_token = _SCRATCH_FOLDERS.set(scratch_folders)
    try:
        df = compute()
    finally:
        _SCRATCH_FOLDERS.reset(context_token)
    result = materialize(df, label)
    for folder in scratch_folders:
        folder.remove_temporary()
    return result


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if its estimated size is at most ``BROADCAST_THRESHOLD_BYTES``.

    Larger inputs are returned unchanged, leaving joins to shuffle them.
    """
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    size_bytes = (
        df.agg(F.sum(sum(string_sizes, lit(8 + 8 * len(df.columns))))).first()[0] or 0
    )
    return broadcast(df) if size_bytes <= BROADCAST_THRESHOLD_BYTES else df


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    # Single spaces are not matched. Java scans for one character class much faster than for an alternation.
    return trim(regexp_replace(text, r"\s(?:\s++|(?<=[\t-\r]))", " "))


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute: Callable[..., Sequence],
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only ``inputs`` leave the JVM.

    ``compute`` receives one Arrow array per input and returns an array or list per output column. The first input must
    be string or binary, and is passed in chunks of bounded size regardless of Spark's batch size.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in iter_chunk_slices(columns[0]):
                results = compute(*(column[chunk] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic, or a filter on an output column would be pushed down and evaluate it twice.
    udf = arrow_udf(compute_in_chunks, result_type).asNondeterministic()
    temp_col = temp_column_name()
    computed = df.withColumn(
        temp_col,
        udf(struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))),
    )
    return computed.withColumns(
        {field.name: col(temp_col)[field.name] for field in fields}
    ).drop(temp_col)


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``text_hash`` that distinguishes texts with a duplicate or null id."""
    return docs.select(*_doc_key_columns(), col("text").cast("string"))


def select_doc_keys(report: DataFrame, condition: str) -> DataFrame:
    """Return the distinct ``doc_id`` and ``text_hash`` pairs of the report rows that match ``condition``."""
    return report.where(condition).select("doc_id", "text_hash").distinct()


def drop_by_doc_keys(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` and ``text_hash`` are in ``keys_to_drop``, using a null-safe anti join.

    If ``keys_to_drop`` is materialized, Spark knows its size and avoids shuffling the texts when it is small.
    """
    key_col = temp_column_name()
    join_keys = keys_to_drop.select(struct("doc_id", "text_hash").alias(key_col))
    return docs.join(
        join_keys, struct(*_doc_key_columns()) == col(key_col), "left_anti"
    )


def deduplicate_by_doc_keys(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return the first row for each ``doc_id`` and ``text_hash`` in ``keys_to_keep``, ordered by the other columns."""
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    sort_cols = [
        col(f"`{name.replace('`', '``')}`").cast("string")
        for name in docs.columns
        if name != "text"
    ]
    return (
        docs.withColumn(key_col, struct(*_doc_key_columns()))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(*sort_cols)),
        )
        .where(col(row_number_col) == 1)
        .join(
            keys_to_keep.select(struct("doc_id", "text_hash").alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col, row_number_col)
    )


def _doc_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    ]
