"""Spark session setup, shared scratch storage and common job utilities."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dropvault.storage import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

Columns = Mapping[str, str]

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 12

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Joins rely on adaptive query execution to split skewed partitions and choose broadcasts from runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use low size thresholds: business keys shuffle only a few bytes per row, but much of the work is post-shuffle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # A load runs hundreds of stages, many with the same generated code. Cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming jobs checkpoint in every micro-batch, so unreferenced checkpoints must be cleaned up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_CHECKPOINT_LOCK = threading.Lock()


def build_session(
    app_name: str = "dropvault", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for warehouse jobs. Master and resource sizing come from spark-submit or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, shared by all executors, initializing it if needed.

    The directory is created under ``spark.checkpoint.dir``, which is required except in local mode.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None)
                or _create_local_checkpoint_dir(spark)
            )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = Folder(spark, get_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so small jobs can use capacity left idle by large ones.

    Results preserve the order of ``items``. Any exception is raised after all jobs have finished.
    """
    return list(iter_concurrent_results(spark, job, items))


def iter_concurrent_results(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Like ``run_concurrently``, but yield each result without waiting for later jobs to finish."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]:
            yield future.result()


def to_ddl(schema: Columns) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame using ``LIMIT 0`` so the optimizer can eliminate joins against it."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Columns
) -> DataFrame:
    """Create a DataFrame from a few rows of run metadata, using Arrow to avoid starting Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schema, map(list, zip(*rows))))), to_ddl(schema)
    )


def _create_local_checkpoint_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = Folder(spark, tempfile.gettempdir()) / f"dropvault-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder.path
