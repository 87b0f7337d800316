"""Tests that streaming queries produce the same tables regardless of batching and restarts."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count_distinct
from pyspark.sql.streaming import StreamingQuery

from dropvault.session import create_scratch_folder
from dropvault.sources import upserts
from dropvault.sources.archive import Archive
from dropvault.sources.csv_drops import DropFolder
from dropvault.sources.tables import Table
from dropvault.sources.upserts import get_live_rows
from dropvault.streaming import sql
from dropvault.streaming.current_rows import get_current_table, keep_current
from dropvault.streaming.daily_revenue import DAILY_REVENUE, keep_daily_revenue
from dropvault.streaming.landing import land_files
from dropvault.streaming.lateness import ORDER_LATENESS, monitor_lateness
from dropvault.streaming.runner import Inbox
from dropvault.streaming.vault import feed_vault
from dropvault.vault.load import build_vault_views
from tests.building import MODEL, build_csv_text
from tests.comparing import assert_matches_sql, rows

OUT_OF_ORDER_BATCH_FILTERS = [
    f"pmod(hash(load_id, source_row), 3) = {batch}" for batch in range(3)
]
IN_ORDER_BATCH_FILTERS = [
    "(load_id, source_row) < ('202510', 9L)",
    "(load_id, source_row) BETWEEN ('202510', 9L) AND ('202510', 17L)",
    "(load_id, source_row) > ('202510', 17L)",
]


@pytest.fixture
def stream(spark, awkward_archive):
    """Return a function that streams an entity's archived rows, one micro-batch per filter."""

    def create_stream(entity_name: str, batch_filters: list[str]):
        inbox = Inbox(
            create_scratch_folder(spark, "inbox"), MODEL[entity_name].landing_columns
        )
        for batch_filter in batch_filters:
            inbox.send(
                Archive(spark, awkward_archive)
                .landed(entity_name)
                .where(batch_filter)
                .coalesce(1)
            )
        return inbox.stream(max_files=1)

    return create_stream


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Return a function that runs a streaming query to completion, restarting it after injected failures.

    The query fails right after the second and fifth table commits, before it checkpoints its progress.
    """
    commit_counter = count(1)
    original_commit = Table.commit

    def commit_and_crash(*args, **kwargs) -> None:
        original_commit(*args, **kwargs)
        if next(commit_counter) in (2, 5):
            raise RuntimeError("crashed for the test")

    def run(start_query: Callable[[], StreamingQuery]) -> None:
        with pytest.raises(StreamingQueryException, match="crashed for the test"):
            start_query().awaitTermination()
        with suppress(StreamingQueryException):
            start_query().awaitTermination()
        start_query().awaitTermination()

    monkeypatch.setattr(Table, "commit", commit_and_crash)
    monkeypatch.setattr(upserts, "PARTS_PER_FOLD", 2)
    return run


def test_streaming_vault_load_matches_batch_load(
    spark, warehouse, awkward_archive, stream, run_with_crashes
):
    suppliers_df = stream("supplier", IN_ORDER_BATCH_FILTERS)
    run_with_crashes(lambda: feed_vault(warehouse, "supplier", suppliers_df))
    table_names = [table.name for table in MODEL.vault_tables(["supplier"])]
    for name, expected_df in build_vault_views(
        Archive(spark, awkward_archive), table_names
    ).items():
        assert rows(warehouse.vault(name).read()) == rows(expected_df), name


def test_late_arriving_row_does_not_overwrite_newer_data(
    warehouse, awkward_archive, stream, run_with_crashes
):
    offers_df = stream("partsupp", OUT_OF_ORDER_BATCH_FILTERS)
    run_with_crashes(lambda: keep_current(warehouse, MODEL["partsupp"], offers_df))
    current_df = get_live_rows(
        get_current_table(warehouse, MODEL["partsupp"]).read()
    ).drop("load_row")
    assert_matches_sql(current_df, sql.STREAM_CURRENT_OFFERS_UPSERT, awkward_archive)


def test_corrections_retract_superseded_revenue(
    warehouse, awkward_archive, stream, run_with_crashes
):
    orders_df = stream("orders", OUT_OF_ORDER_BATCH_FILTERS)
    lines_df = stream("lineitem", OUT_OF_ORDER_BATCH_FILTERS)
    run_with_crashes(lambda: keep_daily_revenue(warehouse, orders_df, lines_df))
    assert_matches_sql(
        warehouse.mart(DAILY_REVENUE).read().drop("priced_lines"),
        sql.STREAM_DAILY_REVENUE,
        awkward_archive,
    )


def test_lateness_monitor_counts_each_row_exactly_once(
    warehouse, awkward_archive, stream, run_with_crashes
):
    orders_df = stream("orders", OUT_OF_ORDER_BATCH_FILTERS)
    run_with_crashes(lambda: monitor_lateness(warehouse, orders_df))
    assert_matches_sql(
        warehouse.mart(ORDER_LATENESS).read(),
        sql.STREAM_ORDER_LATENESS_MONITOR,
        awkward_archive,
    )


def test_each_file_is_ingested_atomically_and_exactly_once(
    spark, warehouse, tmp_path, run_with_crashes
):
    entity = MODEL["orders"]
    # The line with too few fields is deliberately corrupted for the test.
    files = [
        [{"o_orderkey": 1}] * 2,
        [{"o_orderkey": 2}, "3,too few"],
        [],
        [{"o_orderkey": 4}],
    ]
    (tmp_path / "202601").mkdir()
    for index, records in enumerate(files):
        (tmp_path / "202601" / f"orders_{index}.csv").write_text(
            build_csv_text(entity, records)
        )
    run_with_crashes(
        lambda: land_files(warehouse, DropFolder(spark, tmp_path), entity, max_files=2)
    )

    assert rows(
        warehouse.read_landing("202601")["orders"], "o_orderkey", "source_row"
    ) == [(1, 1), (1, 2), (4, 1)]
    outcomes = [
        row[1:]
        for row in rows(
            warehouse.audit.read(),
            "file_name",
            "status",
            "rows_loaded",
            "rows_rejected",
        )
    ]
    assert outcomes == [
        ("SUCCESS", 2, 0),
        ("FAILED", 0, 1),
        ("SUCCESS", 0, 0),
        ("SUCCESS", 1, 0),
    ]
    assert warehouse.audit.read().agg(count_distinct("audit_id")).first()[0] == len(
        files
    )
