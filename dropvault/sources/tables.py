"""Parquet tables with atomic writes.

Spark's built-in overwrite deletes a folder before writing, and its append exposes files one at a time, so a failed
job leaves a corrupt table. Here every write goes to a new folder, and the table consists of the folders listed
in its latest commit file. Readers never see partial writes, a job can read the table it is overwriting, and
existing files are never modified or deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, regexp_extract

from dropvault.session import Columns, to_ddl, create_empty_df
from dropvault.storage import Folder, Journal

# Captures the table name and the random write ID that follows it in a data file path.
TABLE_PATH_PATTERN = ".*/([^/]+)/([0-9a-f]{32})/"


@dataclass(frozen=True)
class TableManifest:
    """A schema and a mapping of part names to the Parquet folders that store them."""

    columns: Columns | None
    parts: dict[str, str]


class Table:
    """A stored table made of named parts, such as one per load. Writing to an existing part overwrites it."""

    def __init__(self, folder: Folder, columns: Columns | None = None):
        self.folder = folder
        self.name = folder.path.rpartition("/")[2]
        self.columns = columns
        self._commits = folder / "_commits"

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._commits.last_name("*.json") is not None

    def create_if_absent(self) -> None:
        """Create an empty table with the declared schema if it does not already exist."""
        if not self.exists():
            self.commit(TableManifest(self.columns, {}))

    def parts(self, prefix: str = "") -> list[str]:
        """Return the sorted part names, optionally filtered by ``prefix``."""
        return sorted(
            name for name in self._contents().parts if name.startswith(prefix)
        )

    def parts_where(self, condition: Column) -> list[str]:
        """Return the parts with a row matching ``condition``, plus any other parts from the same writes."""
        write_id_expr = regexp_extract(input_file_name(), TABLE_PATH_PATTERN, 2)
        write_ids = {
            name
            for (name,) in self.read()
            .where(condition)
            .select(write_id_expr)
            .distinct()
            .collect()
        }
        return [
            name
            for name, path in self._contents().parts.items()
            if path.split("/")[0] in write_ids
        ]

    def folders(self) -> list[str]:
        """Return the Parquet folders in the current snapshot, which external tools can read directly."""
        return [f"{self.folder}/{path}" for path in self._contents().parts.values()]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the committed rows, optionally limited to ``parts``. Later writes don't affect it."""
        manifest = self._contents()
        columns = self.columns or manifest.columns
        if columns is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        paths = [
            f"{self.folder}/{path}"
            for name, path in manifest.parts.items()
            if parts is None or name in parts
        ]
        return read_folders(self.folder.spark, paths, columns)

    def append(self, rows: DataFrame, part: str | None = None) -> None:
        """Append rows. Passing a ``part`` name makes the write idempotent."""
        self.commit(self.draft(rows, part))

    def replace(self, rows: DataFrame, part: str | None = None) -> None:
        """Atomically overwrite the table once the new rows are fully written."""
        self.commit(self.draft(rows, part), drop=self.parts())

    def rewrite(
        self,
        parts: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        new_part: str | None = None,
    ) -> None:
        """Apply ``transform`` to ``parts`` and replace them with one part. Parts added in the meantime are kept."""
        self.commit(self.draft(transform(self.read(parts)), new_part), drop=parts)

    def replace_parts(
        self, rows: DataFrame, part: Column, drop: Collection[str] = ()
    ) -> None:
        """Write one part per value of the expression ``part``, drop the parts in ``drop`` and keep all others."""
        write_id = uuid.uuid4().hex
        # Rebalance by part so the file count depends on each part's size rather than on the number of tasks.
        rebalanced = rows.withColumn("part", part).hint("rebalance", "part")
        self._writer(rebalanced).partitionBy("part").parquet(
            f"{self.folder}/{write_id}"
        )
        parts = {
            name.removeprefix("part="): f"{write_id}/{name}"
            for name in (self.folder / write_id).names("part=*")
        }
        self.commit(TableManifest(dict(rows.dtypes), parts), drop)

    def draft(self, rows: DataFrame, part: str | None = None) -> TableManifest:
        """Stage rows in storage. They are not visible to readers until ``commit`` is called."""
        write_id = uuid.uuid4().hex
        self._writer(rows).parquet(f"{self.folder}/{write_id}")
        return TableManifest(dict(rows.dtypes), {part or write_id: write_id})

    def read_draft(self, manifest: TableManifest) -> DataFrame:
        """Read the rows of a staged write, whether or not it has been committed."""
        return read_folders(
            self.folder.spark,
            [f"{self.folder}/{path}" for path in manifest.parts.values()],
            manifest.columns,
        )

    def commit(self, manifest: TableManifest, drop: Collection[str] = ()) -> None:
        """Atomically publish a staged write and remove the parts in ``drop`` from the table."""
        journal = Journal(self._commits)
        parts = (journal.latest() or {}).get("parts", {})
        retained_parts = {
            name: path for name, path in parts.items() if name not in drop
        }
        journal.add(
            {"columns": manifest.columns, "parts": retained_parts | manifest.parts}
        )

    def unused_folders(self) -> list[str]:
        """List orphaned folders from replaced or failed writes, safe to delete once no job is using the table."""
        active_write_ids = {
            path.split("/")[0] for path in self._contents().parts.values()
        }
        return [
            f"{self.folder}/{name}"
            for name in self.folder.names("[0-9a-f]*")
            if name not in active_write_ids
        ]

    def _contents(self) -> TableManifest:
        latest_commit = Journal(self._commits).latest()
        return (
            TableManifest(**latest_commit) if latest_commit else TableManifest(None, {})
        )

    @staticmethod
    def _writer(rows: DataFrame):
        # Snappy can't compress hex hashes at all. Zstandard level 1 halves their size and is just as fast.
        writer = rows.write.option("compression", "zstd").option(
            "parquet.compression.codec.zstd.level", 1
        )
        # Parquet v2 delta-encodes keys and row numbers, and stores string lengths separately from their bytes.
        return writer.option("parquet.writer.version", "v2")


def read_folders(
    spark: SparkSession, folders: Collection[str], columns: Columns
) -> DataFrame:
    """Read zero or more Parquet folders with the given schema. Columns missing from a file are read as null."""
    return (
        spark.read.schema(to_ddl(columns)).parquet(*folders)
        if folders
        else create_empty_df(spark, columns)
    )
