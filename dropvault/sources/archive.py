"""An archive of historical drops, stored as Parquet tables in one folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from dropvault.functions.text import all_not_null
from dropvault.model import Model, sales_model
from dropvault.operators.history import get_last_rows
from dropvault.session import Columns, to_ddl
from dropvault.sources.csv_drops import RestoredDrops
from dropvault.sources.warehouse import AUDIT_COLUMNS

# The month that archive jobs treat as the incoming load by default.
DEFAULT_LOAD = "202601"

CSV_LINE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "load_id": "string",
    "entity": "string",
    "line": "string",
}


class Archive:
    """Reader for the tables in an archive folder.

    The folder contains ``<entity>_drop.parquet`` with all landed loads, typed but not cleaned;
    ``csv_lines.parquet`` with the raw lines of the source files; and ``load_audit.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Model | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.model = model or sales_model()

    def landed(self, entity: str) -> DataFrame:
        """Read an entity's rows from all loads. Archived rows are numbered per load, not per file."""
        schema = {
            name: data_type
            for name, data_type in self.model[entity].landing_columns.items()
            if name != "load_row"
        }
        return self._table(f"{entity}_drop", schema).selectExpr(
            "*", "source_row AS load_row"
        )

    def landing(
        self, entities: Iterable[str] | None = None, where: Column | None = None
    ) -> dict[str, DataFrame]:
        """Map entity names to their landed rows, optionally filtered by ``where``. Defaults to all enabled entities."""
        tables = {
            entity.name: self.landed(entity.name)
            for entity in self.model.entities(entities)
        }
        return (
            tables
            if where is None
            else {name: df.where(where) for name, df in tables.items()}
        )

    def keyed(self, entity: str) -> DataFrame:
        """Return an entity's rows where all key columns are non-null."""
        return self.landed(entity).where(all_not_null(self.model[entity].key))

    def current(self, entity: str) -> DataFrame:
        """Return an entity's latest row per key."""
        return get_last_rows(self.keyed(entity), self.model[entity].key)

    def snapshots(self, entity: str) -> DataFrame:
        """Return an entity's latest row per key within each load."""
        return get_last_rows(
            self.keyed(entity), [*self.model[entity].key, "load_id"], ["load_row"]
        )

    def csv_lines(self, entities: Iterable[str] | None = None) -> DataFrame:
        """Read the raw lines of the source files, optionally filtered to the given entities."""
        lines = self._table("csv_lines", CSV_LINE_COLUMNS)
        return (
            lines
            if entities is None
            else lines.where(col("entity").isin(list(entities)))
        )

    def restored_drops(self, entities: Iterable[str] | None = None) -> RestoredDrops:
        """Restore source files for the given entities (default: all) to scratch storage until the application exits."""
        return RestoredDrops.scratch(self.spark).restore(self.csv_lines(entities))

    def load_audit(self) -> DataFrame:
        """Read the audit table, which has one row per entity load attempt."""
        return self._table("load_audit", AUDIT_COLUMNS)

    def _table(self, name: str, schema: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.folder}/{name}.parquet"
        )


def load_ids(df: DataFrame) -> list[str]:
    """Return the distinct load IDs in ``df``, oldest first. Only one short string per month is collected."""
    return sorted(row.load_id for row in df.select("load_id").distinct().collect())
