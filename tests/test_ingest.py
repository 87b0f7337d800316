"""Tests for delivery ingestion: load types, failures, quarantine, auditing and restarts."""

from __future__ import annotations

import pytest

from dropvault.landing import audit
from dropvault.landing.ingest import IngestFailed, catch_up, ingest
from dropvault.sources.csv_drops import DropFolder
from tests.building import MODEL, write_drop
from tests.comparing import rows

# Synthetic record with a deliberately invalid o_totalprice.
MALFORMED_ORDER_LINE = "9,1,O,lots,2026-01-01,,,,"


@pytest.fixture
def drops(spark, tmp_path) -> DropFolder:
    for load_id, key in {"202512": 1, "202601": 2}.items():
        write_drop(
            tmp_path / load_id,
            {"region": [{"r_regionkey": key}], "orders": [{"o_orderkey": key}] * 2},
        )
    return DropFolder(spark, tmp_path)


def keys(warehouse, entity_name: str) -> list[int]:
    return [
        key
        for (key,) in rows(
            warehouse.landing(MODEL[entity_name]).read(), *MODEL[entity_name].key
        )
    ]


def test_full_load_overwrites_table_and_append_overwrites_only_its_load(
    warehouse, drops
):
    for load_id in ("202512", "202601", "202601"):
        ingest(warehouse, drops, load_id, ["orders", "region"], run_id="night")
    assert (keys(warehouse, "region"), keys(warehouse, "orders")) == ([2], [1, 1, 2, 2])

    attempts = warehouse.audit.read().orderBy("audit_id").collect()
    assert len({attempt.audit_id for attempt in attempts}) == 6
    assert all(
        attempt.start_ts <= attempt.end_ts and attempt.run_id == "night"
        for attempt in attempts
    )
    assert [(a.file_name, a.rows_loaded) for a in attempts[:2]] == [
        ("202512/region.csv", 1),
        ("202512/orders.csv", 2),
    ]


def test_failed_delivery_leaves_table_unchanged_without_blocking_other_entities(
    warehouse, drops, tmp_path
):
    ingest(warehouse, drops, "202601", ["orders"])
    write_drop(
        tmp_path / "202601", {"orders": [{"o_orderkey": 8}, MALFORMED_ORDER_LINE]}
    )
    with pytest.raises(
        IngestFailed, match=r"orders.csv line 3 \(type:o_totalprice\)"
    ) as ingest_error:
        ingest(
            warehouse, drops, "202601", ["region", "nation", "orders"], run_id="night"
        )

    assert [attempt.status for attempt in ingest_error.value.attempts] == [
        "SUCCESS",
        "FAILED",
        "FAILED",
    ]
    assert (keys(warehouse, "region"), keys(warehouse, "orders")) == ([2], [2, 2])
    assert warehouse.landing(MODEL["nation"]).exists()
    with pytest.raises(audit.AuditGateFailed) as audit_error:
        audit.require_passed(
            warehouse.audit.read(), ["region", "part"], "202601", "night"
        )
    assert (audit_error.value.missing, audit_error.value.failed) == (
        ["part"],
        ["nation", "orders"],
    )


def test_read_error_is_audited_and_reraised_without_blocking_other_entities(
    warehouse, drops, tmp_path
):
    (tmp_path / "202601" / "nation.csv.gz").write_text(
        "deliberately not gzip, made up for the test"
    )
    with pytest.raises(Exception, match="nation.csv.gz") as read_error:
        ingest(warehouse, drops, "202601", ["nation", "orders"])
    assert not isinstance(read_error.value, IngestFailed)
    assert rows(warehouse.audit.read(), "entity", "status") == [
        ("nation", "FAILED"),
        ("orders", "SUCCESS"),
    ]


def test_quarantined_lines_are_retained_until_corrected_delivery_is_ingested(
    warehouse, drops, tmp_path
):
    quarantine = warehouse.quarantine(MODEL["orders"])
    write_drop(
        tmp_path / "202601", {"orders": [MALFORMED_ORDER_LINE, {"o_orderkey": 8}]}
    )
    (attempt,) = ingest(warehouse, drops, "202601", ["orders"], quarantine=True)
    assert (attempt.rows_loaded, attempt.rows_rejected) == (1, 1)
    assert rows(quarantine.read()) == [
        ("202601", "202601/orders.csv", 2, MALFORMED_ORDER_LINE, "type", "o_totalprice")
    ]

    write_drop(tmp_path / "202601", {"orders": [{"o_orderkey": 9}, {"o_orderkey": 8}]})
    ingest(warehouse, drops, "202601", ["orders"], quarantine=True)
    assert (keys(warehouse, "orders"), rows(quarantine.read())) == ([8, 9], [])


@pytest.mark.parametrize(
    "text", ["", "r_regionkey,r_name,r_comment\n"], ids=["no bytes", "header alone"]
)
def test_empty_full_load_truncates_table(warehouse, drops, tmp_path, text):
    (tmp_path / "202601" / "region.csv").write_text(text)
    assert [
        attempt.rows_loaded for attempt in catch_up(warehouse, drops, ["region"])
    ] == [1, 0]
    assert keys(warehouse, "region") == []


def test_catch_up_recovers_from_crash_between_landing_and_audit(
    warehouse, drops, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(audit, "record", lambda *_: 1 / 0)
        catch_up(warehouse, drops, ["region", "orders"])
    assert keys(warehouse, "orders") == [1, 1]

    catch_up(warehouse, drops, ["region", "orders"])
    assert (keys(warehouse, "region"), keys(warehouse, "orders")) == ([2], [1, 1, 2, 2])
    assert catch_up(warehouse, drops, ["region", "orders"]) == []


def test_catch_up_skips_superseded_full_loads(warehouse, drops):
    ingest(warehouse, drops, "202601", ["region", "orders"])
    assert [
        (a.entity, a.load_id) for a in catch_up(warehouse, drops, ["region", "orders"])
    ] == [("orders", "202512")]


def test_invalid_load_id_is_rejected_before_any_write(warehouse, drops):
    with pytest.raises(ValueError, match="YYYYMM"):
        ingest(warehouse, drops, "2026*")
    assert warehouse.stored_tables() == {}


def test_audit_gate_fails_for_unknown_run(warehouse):
    with pytest.raises(audit.AuditGateFailed, match="region"):
        audit.require_passed(warehouse.audit.read(), ["region"], "202601", "night")
