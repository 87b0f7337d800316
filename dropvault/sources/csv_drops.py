"""Read monthly CSV drops as DataFrames of numbered lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, regexp_extract

from dropvault.model import Entity
from dropvault.operators.joins import broadcast_if_small
from dropvault.session import create_scratch_folder
from dropvault.storage import Folder

LINES_PER_CHUNK = 200_000

_LOAD_ID_PATTERN = re.compile(r"[0-9]{4}(0[1-9]|1[0-2])")
_LOAD_ID_GLOB = "[0-9]" * 6
_SPLIT_SETTING = "spark.sql.files.minPartitionNum"
_SOURCE_LINE_EXPRS = (
    "_metadata.file_path AS path",
    "_metadata.file_block_start AS split_start",
    "value AS line",
)


class MissingDeliveryError(FileNotFoundError):
    """Raised when a drop has no file for an entity."""


def require_load_id(load_id: str) -> str:
    """Validate that the load ID is a month in YYYYMM format and return it."""
    if not _LOAD_ID_PATTERN.fullmatch(load_id):
        raise ValueError(f"load id '{load_id}' is not a month as YYYYMM")
    return load_id


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits consistent across scans within this block, even if executors are added or removed.

    By default, Spark sizes splits based on the number of cores currently available.
    """
    if spark.conf.get(_SPLIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SPLIT_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SPLIT_SETTING)


class DropFolder:
    """Reader for drops in their source layout: one folder per load, with one or more files per entity.

    ``location`` is the parent folder of the loads, or a path template such as ``in/sales_{load_id}``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        location = str(location).rstrip("/")
        self.location = location if "{load_id}" in location else location + "/{load_id}"
        load_folder = next(
            name for name in reversed(self.location.split("/")) if "{load_id}" in name
        )
        self._load_pattern = (
            ".*/"
            + f"({_LOAD_ID_GLOB})".join(map(re.escape, load_folder.split("{load_id}")))
            + "/"
        )

    def load_ids(self) -> list[str]:
        """Return the IDs of all loads that have a folder, oldest first."""
        folders = Folder(
            self.spark, self.location.replace("{load_id}", _LOAD_ID_GLOB)
        ).matches()
        return sorted(
            re.match(self._load_pattern, folder + "/")[1] for folder in folders
        )

    def lines(self, entity: Entity, load_id: str) -> DataFrame:
        """Read an entity's files for one load as numbered lines, including headers."""
        path = self._files(entity).replace("{load_id}", load_id)
        files = Folder(self.spark, path).matches()
        if not files:
            raise MissingDeliveryError(f"no file matches {path}")
        escaped_paths = [re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", file) for file in files]
        return self.numbered(
            self.spark.read.text(escaped_paths, recursiveFileLookup=True).selectExpr(
                *_SOURCE_LINE_EXPRS
            )
        )

    def arriving_text(self, entity: Entity, max_files: int | None = None) -> DataFrame:
        """Stream an entity's raw lines from all loads as input to ``numbered``, up to ``max_files`` per trigger."""
        # Raise maxFileAge so the stream doesn't skip files copied in with an old modification time.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if max_files:
            options["maxFilesPerTrigger"] = max_files
        path = self._files(entity).replace("{load_id}", _LOAD_ID_GLOB)
        return self.spark.readStream.load(path, format="text", **options).selectExpr(
            *_SOURCE_LINE_EXPRS
        )

    def numbered(self, lines: DataFrame) -> DataFrame:
        """Return each ``line`` with its ``load_id``, ``file_name``, ``line_no`` (1-based per file) and ``load_row``.

        ``load_row`` numbers lines across all files of a load, in file name order. Files are read in parallel splits
        without shuffling the lines: a first pass counts the lines per split, and a cumulative sum of those counts
        gives each split's starting line number. The second pass fails if the splits have changed; see
        ``steady_splits``.
        """
        lines = lines.selectExpr("*", "monotonically_increasing_id() AS id")
        splits = lines.groupBy("path", "split_start").agg(
            F.min("id").alias("id"), count("*").alias("size")
        )
        splits = broadcast_if_small(
            self._first_line_numbers(splits).withColumnRenamed("id", "first_id")
        )
        is_in_split = "id - first_id BETWEEN 0 AND size - 1"
        offset = f"if({is_in_split}, id - first_id, raise_error(path || ' changed while being read'))"
        return lines.join(splits, ["path", "split_start"], "left").selectExpr(
            "load_id",
            "file_name",
            f"line_no + {offset} AS line_no",
            "load_row + (id - first_id) AS load_row",
            "line",
        )

    def _first_line_numbers(self, splits: DataFrame) -> DataFrame:
        """Compute the starting ``line_no`` and ``load_row``, given one row per split of ``size`` consecutive lines."""
        source_columns = {
            "load_id": regexp_extract(
                expr(_decode_path_sql("path")), self._load_pattern, 1
            ),
            "file_name": expr(self._file_name()),
        }
        window_sql = (
            "ORDER BY file_name, path, split_start, id ROWS UNBOUNDED PRECEDING"
        )
        return (
            splits.withColumns(source_columns)
            .coalesce(1)
            .selectExpr(
                "*",
                f"sum(size) OVER (PARTITION BY load_id, file_name {window_sql}) - size + 1 AS line_no",
                f"sum(size) OVER (PARTITION BY load_id {window_sql}) - size + 1 AS load_row",
            )
        )

    def _files(self, entity: Entity) -> str:
        """Return the glob pattern for an entity's files, with a ``{load_id}`` placeholder."""
        return f"{self.location}/{entity.file_pattern}"

    def _file_name(self) -> str:
        return _decode_path_sql("substring_index(path, '/', -2)")


class RestoredDrops(DropFolder):
    """Drops restored to storage from a table of raw lines so they can be reloaded.

    Each file is restored as a folder of sequential chunks, so no single task has to write a very large file.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, f"{root}/load_id={{load_id}}")
        self.root = str(root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> RestoredDrops:
        """Create an empty temporary drop folder that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "drops").path)

    def restore(
        self, lines: DataFrame, piece_lines: int = LINES_PER_CHUNK
    ) -> RestoredDrops:
        """Append complete files from rows of ``load_id``, ``entity``, ``file_name``, ``line_no`` and ``line``."""
        partition_columns = ["load_id", "entity", "file_name", "piece"]
        (
            lines.selectExpr(
                "*", f"lpad(string(line_no DIV {piece_lines}), 15, '0') AS piece"
            )
            .repartition(*partition_columns)
            .sortWithinPartitions(*partition_columns, "line_no")
            .select(*partition_columns, "line")
            .write.mode("append")
            .partitionBy(*partition_columns)
            .text(self.root)
        )
        return self

    def _files(self, entity: Entity) -> str:
        return f"{self.location}/entity={entity.name}"

    def _file_name(self) -> str:
        # Decode twice: the name was escaped as a partition value and again as part of a URI.
        return _decode_path_sql(
            _decode_path_sql("regexp_extract(path, '/file_name=([^/]*)/piece=')")
        )


def _decode_path_sql(path_expr: str) -> str:
    return f"url_decode(replace({path_expr}, '+', '%2B'))"
