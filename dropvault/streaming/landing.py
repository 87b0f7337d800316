"""Ingest CSV files into the landing layer as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from dropvault.functions.calendar import timestamp_ntz_literal
from dropvault.landing import audit
from dropvault.landing.parsing import (
    IS_INVALID_LINE,
    IS_VALID_LINE,
    to_landing_rows,
    parse_lines,
)
from dropvault.model import Entity
from dropvault.operators.joins import broadcast_if_small
from dropvault.sources.csv_drops import DropFolder, steady_splits
from dropvault.sources.warehouse import Warehouse
from dropvault.streaming.runner import start


def land_files(
    warehouse: Warehouse,
    drop_folder: DropFolder,
    entity: Entity,
    max_files: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each incoming file of an append-load entity to its landing table, atomically and exactly once.

    A file with any invalid line is rejected entirely, without affecting other files. Every file gets an audit row
    with its invalid line count in ``rows_rejected``.
    """
    if entity.load_type != "append":
        raise ValueError(
            f"{entity.name} is replaced whole by each delivery, so it can't be landed file by file"
        )

    def ingest_batch(raw_df: DataFrame, batch_name: str) -> None:
        with steady_splits(raw_df.sparkSession):
            write_parsed_batch(
                parse_lines(drop_folder.numbered(raw_df), entity), batch_name
            )

    def write_parsed_batch(parsed_df: DataFrame, batch_name: str) -> None:
        start_ts = audit.utc_now()
        file_stats = broadcast_if_small(
            parsed_df.groupBy("load_id", "file_name").agg(
                expr(f"count_if({IS_VALID_LINE}) AS good_lines"),
                expr(f"count_if({IS_INVALID_LINE}) AS rows_rejected"),
            )
        )
        is_valid_file = col("rows_rejected") == 0
        valid_df = parsed_df.join(
            file_stats.where(is_valid_file), ["load_id", "file_name"], "semi"
        )
        part_name = concat("load_id", lit(f"-{batch_name}"))
        warehouse.landing(entity).replace_parts(
            to_landing_rows(valid_df, entity, start_ts), part_name
        )

        audit_columns = {
            "entity": lit(entity.name),
            "layer": lit(audit.INGEST),
            "status": when(is_valid_file, audit.SUCCESS).otherwise(audit.FAILED),
            "rows_loaded": when(is_valid_file, col("good_lines")).otherwise(0),
            "start_ts": timestamp_ntz_literal(start_ts),
            "end_ts": timestamp_ntz_literal(audit.utc_now()),
            "run_id": lit(batch_name),
        }
        audit.record(warehouse, file_stats.withColumns(audit_columns), part=batch_name)

    return start(
        drop_folder.arriving_text(entity, max_files),
        warehouse,
        f"land_{entity.name}",
        ingest_batch,
        every,
    )
