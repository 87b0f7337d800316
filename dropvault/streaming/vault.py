"""Streaming ingestion into the vault."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dropvault.sources.upserts import compact_parts
from dropvault.sources.warehouse import Warehouse
from dropvault.streaming.runner import start
from dropvault.vault.load import load_vault


def feed_vault(
    warehouse: Warehouse,
    entity: str,
    rows: DataFrame,
    tables: Sequence[str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append new records from a stream of landed rows to the entity's vault tables, or only to those in ``tables``.

    Rows must arrive in load order, but batch boundaries may fall anywhere. Each batch goes through the monthly
    loader, which deduplicates against the stored tables, so a key resent months later is not inserted again.
    Small per-batch parts are compacted as they accumulate.
    """

    def load_batch(batch_df: DataFrame, _: str) -> None:
        load_vault(warehouse, {entity: batch_df}, tables=tables, partial=True)
        for table in warehouse.model.vault_tables([entity]):
            if tables is None or table.name in tables:
                compact_parts(
                    warehouse.vault(table.name), table.identity[0], lambda df, _: df
                )

    return start(rows, warehouse, f"vault_{entity}", load_batch, every)
