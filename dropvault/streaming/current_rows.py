"""Maintain the latest row per key from a stream that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from dropvault.functions.text import all_not_null
from dropvault.model import Entity
from dropvault.operators.history import LOAD_ORDER
from dropvault.sources.tables import Table
from dropvault.sources.upserts import upsert
from dropvault.sources.warehouse import Warehouse
from dropvault.streaming.runner import start


def get_current_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the table maintained by ``keep_current``. Read it through ``get_live_rows``."""
    return warehouse.mart(f"current_{entity.name}")


def keep_current(
    warehouse: Warehouse, entity: Entity, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert landed rows, keeping each numeric key's latest row in load order and its ``first_load_id``.

    Existing and incoming rows are deduplicated together, so late data never overwrites newer rows and replaying
    a batch is idempotent.
    """
    value_columns = [
        name
        for name in (*entity.columns, "load_id", "source_row", "load_row")
        if name not in entity.key
    ]

    def get_latest_rows(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*entity.key)
            .agg(
                max_by(struct(*value_columns), struct(*LOAD_ORDER)).alias("row"),
                F.min("first_load_id").alias("first"),
            )
            .select(*entity.key, "row.*", col("first").alias("first_load_id"))
        )

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        upsert(
            get_current_table(warehouse, entity),
            batch_df,
            batch_df.select(*entity.key),
            get_latest_rows,
        )

    valid_df = rows.where(all_not_null(entity.key)).select(
        *entity.key, *value_columns, col("load_id").alias("first_load_id")
    )
    return start(valid_df, warehouse, f"current_{entity.name}", upsert_batch, every)
