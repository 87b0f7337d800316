"""Ingest CSV drops into the landing tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import chain, islice

from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, struct, to_json, xxhash64

from dropvault.functions.calendar import timestamp_ntz_literal
from dropvault.landing import audit
from dropvault.landing.parsing import (
    IS_INVALID_LINE,
    IS_VALID_LINE,
    explain_parse_errors,
    to_landing_rows,
    parse_lines,
)
from dropvault.model import Entity
from dropvault.session import iter_concurrent_results, create_small_df
from dropvault.sources.csv_drops import (
    DropFolder,
    MissingDeliveryError,
    require_load_id,
    steady_splits,
)
from dropvault.sources.tables import TableManifest, Table
from dropvault.sources.warehouse import QUARANTINE_COLUMNS, Warehouse

log = logging.getLogger(__name__)

_PARSE_METRICS = (
    f"count_if({IS_VALID_LINE}) AS good",
    f"count_if({IS_INVALID_LINE}) AS bad",
    f"min(if({IS_INVALID_LINE}, format_string('%s line %d (%s)', file_name, line_no, fault), NULL)) AS example",
    "min(file_name) AS first_file",
)


class MalformedDelivery(ValueError):
    """Raised when a delivery has lines that violate the CSV format or the declared types."""


@dataclass
class IngestAttempt:
    """One attempt to ingest a delivery. Holds the audit row's fields, plus the ``error`` if it failed."""

    load_id: str
    entity: str
    run_id: str
    start_ts: datetime
    layer: str = audit.INGEST
    status: str = audit.FAILED
    rows_loaded: int = 0
    rows_rejected: int = 0
    file_name: str = ""
    end_ts: datetime | None = None
    error: Exception | None = None


class IngestFailed(RuntimeError):
    """Raised when any delivery fails to ingest. ``attempts`` holds all attempts, including successful ones."""

    def __init__(self, attempts: Sequence[IngestAttempt]):
        super().__init__(
            "; ".join(f"{a.entity} {a.load_id}: {a.error}" for a in attempts if a.error)
        )
        self.attempts = list(attempts)


@dataclass(frozen=True)
class _StagedDelivery:
    """A validated and written delivery awaiting commit. ``landing`` is None if the table already has its rows."""

    landing: TableManifest | None
    quarantine: TableManifest
    rows_loaded: int
    rows_rejected: int
    first_file: str


def ingest(
    warehouse: Warehouse,
    drops: DropFolder,
    load_id: str,
    entities: Iterable[str] | None = None,
    run_id: str = audit.MANUAL_RUN,
    quarantine: bool = False,
) -> list[IngestAttempt]:
    """Ingest one load for the enabled or named entities, atomically per entity, and audit every attempt.

    A full-load entity overwrites its whole landing table, and an append entity only the rows of the same load, so
    reruns don't create duplicates. One invalid line fails its delivery, unless ``quarantine`` is set, in which case
    invalid lines are quarantined. A failure doesn't stop other entities; ``IngestFailed`` is raised at the end.

    If an entity's latest delivery is re-ingested unchanged, it keeps its load timestamp. The vault then treats it
    as the same batch and inserts nothing, even if the delivery contains conflicting rows.
    """
    entities_by_load = {load_id: warehouse.model.entities(entities)}
    return _require_landed(
        ingest_loads(warehouse, drops, entities_by_load, run_id, quarantine)
    )


def catch_up(
    warehouse: Warehouse,
    drops: DropFolder,
    entities: Iterable[str] | None = None,
    run_id: str = audit.MANUAL_RUN,
    quarantine: bool = False,
) -> list[IngestAttempt]:
    """Ingest all deliveries with no successful attempt in the audit log. Safe to rerun after any interruption.

    A full-load entity is never reverted to an older load. A failed delivery doesn't stop the remaining
    ones; ``IngestFailed`` is raised at the end.
    """
    selected_entities = warehouse.model.entities(entities)
    loads_by_entity = audit.landed_loads(warehouse.audit.read())

    def is_pending(entity: Entity, load_id: str) -> bool:
        ingested_ids = loads_by_entity.get(entity.name, [])
        return (
            load_id > max(ingested_ids, default="")
            if entity.load_type == "full"
            else load_id not in ingested_ids
        )

    pending = {
        load_id: [entity for entity in selected_entities if is_pending(entity, load_id)]
        for load_id in drops.load_ids()
    }
    return _require_landed(ingest_loads(warehouse, drops, pending, run_id, quarantine))


def ingest_loads(
    warehouse: Warehouse,
    drops: DropFolder,
    entities_by_load: Mapping[str, Sequence[Entity]],
    run_id: str = audit.MANUAL_RUN,
    quarantine: bool = False,
) -> Iterator[list[IngestAttempt]]:
    """Ingest the given entities for each load, and yield each load's attempts, including failures, once audited.

    Deliveries are read and written concurrently, then committed sequentially: oldest load first, and in the given
    order within a load. An error other than a missing file or an invalid line, such as a full disk, isn't a data
    error. It is re-raised unchanged once its load has been audited, aborting the remaining loads.
    """
    load_ids = sorted(
        require_load_id(load_id)
        for load_id, entities in entities_by_load.items()
        if entities
    )
    # The start time is also the load timestamp that the vault orders loads by, so it must be unique per load.
    start_ts = audit.utc_now()
    attempts = [
        IngestAttempt(
            load_id, entity.name, run_id, start_ts + timedelta(microseconds=index)
        )
        for index, load_id in enumerate(load_ids)
        for entity in entities_by_load[load_id]
    ]

    def try_stage(
        attempt: IngestAttempt,
    ) -> tuple[IngestAttempt, _StagedDelivery | None]:
        try:
            return attempt, _stage_delivery(
                warehouse,
                drops,
                attempt,
                quarantine,
                may_repeat=attempt.load_id == load_ids[0],
            )
        except Exception as error:
            attempt.error = error
            return attempt, None

    with steady_splits(warehouse.spark):
        staging_results = iter_concurrent_results(warehouse.spark, try_stage, attempts)
        for load_id in load_ids:
            load_attempts = [
                _finalize_attempt(warehouse, *result)
                for result in islice(staging_results, len(entities_by_load[load_id]))
            ]
            audit_rows = [
                [getattr(attempt, name) for name in audit.ATTEMPT_COLUMNS]
                for attempt in load_attempts
            ]
            audit.record(
                warehouse,
                create_small_df(warehouse.spark, audit_rows, audit.ATTEMPT_COLUMNS),
            )
            for attempt in load_attempts:
                if attempt.error and not isinstance(
                    attempt.error, (MissingDeliveryError, MalformedDelivery)
                ):
                    raise attempt.error
            yield load_attempts


def _require_landed(
    attempt_batches: Iterable[list[IngestAttempt]],
) -> list[IngestAttempt]:
    attempts = list(chain.from_iterable(attempt_batches))
    if any(attempt.error for attempt in attempts):
        raise IngestFailed(attempts)
    return attempts


def _stage_delivery(
    warehouse: Warehouse,
    drops: DropFolder,
    attempt: IngestAttempt,
    quarantine: bool,
    may_repeat: bool,
) -> _StagedDelivery:
    """Parse, count and write a delivery in one pass over its lines."""
    entity = warehouse.model[attempt.entity]
    observation = Observation()
    parsed_df = parse_lines(drops.lines(entity, attempt.load_id), entity)
    landing_df = to_landing_rows(
        parsed_df.observe(observation, *map(expr, _PARSE_METRICS)),
        entity,
        attempt.start_ts,
    )
    landing_manifest = warehouse.landing(entity).draft(landing_df, attempt.load_id)
    quarantine_manifest = TableManifest(QUARANTINE_COLUMNS, {})
    metrics = observation.get
    if metrics["bad"] and not quarantine:
        raise MalformedDelivery(
            f"{metrics['bad']} bad lines, such as {metrics['example']}"
        )
    if metrics["bad"]:
        invalid_df = explain_parse_errors(parsed_df).select(*QUARANTINE_COLUMNS)
        quarantine_manifest = warehouse.quarantine(entity).draft(
            invalid_df, attempt.load_id
        )
    if may_repeat and _is_duplicate_delivery(
        warehouse.landing(entity), attempt.load_id, landing_manifest
    ):
        landing_manifest = None
    return _StagedDelivery(
        landing_manifest,
        quarantine_manifest,
        metrics["good"],
        metrics["bad"],
        metrics["first_file"] or "",
    )


def _is_duplicate_delivery(
    table: Table, load_id: str, staged_manifest: TableManifest
) -> bool:
    """Check whether this load is the table's most recent ingest and matches the staged rows, ignoring ``load_dts``."""
    if table.parts(load_id) != [load_id]:
        return False
    # Each row includes its source row number, so duplicates can't cancel out in the XOR checksum.
    checksum = bit_xor(
        xxhash64(
            to_json(struct(*(name for name in table.columns if name != "load_dts")))
        )
    )
    dfs = table.read([load_id]), table.read_draft(staged_manifest)
    stored_stats, staged_stats = (
        df.agg(F.max("load_dts"), count("*"), checksum).first() for df in dfs
    )
    if stored_stats[0] is None or stored_stats[1:] != staged_stats[1:]:
        return False
    return (
        table.read()
        .where(col("load_dts") > timestamp_ntz_literal(stored_stats[0]))
        .isEmpty()
    )


def _finalize_attempt(
    warehouse: Warehouse, attempt: IngestAttempt, staged: _StagedDelivery | None
) -> IngestAttempt:
    """Commit the staged delivery, if any, and record the result on the attempt."""
    entity = warehouse.model[attempt.entity]
    try:
        if staged:
            _commit_delivery(warehouse, entity, attempt.load_id, staged)
        else:
            warehouse.landing(entity).create_if_absent()
    except Exception as error:
        attempt.error = attempt.error or error

    attempt.end_ts = audit.utc_now()
    if attempt.error:
        log.error("%s %s failed: %s", entity.name, attempt.load_id, attempt.error)
        return attempt
    attempt.status, attempt.file_name = audit.SUCCESS, staged.first_file
    attempt.rows_loaded, attempt.rows_rejected = (
        staged.rows_loaded,
        staged.rows_rejected,
    )
    log.info("%s %s landed %d rows", entity.name, attempt.load_id, attempt.rows_loaded)
    return attempt


def _commit_delivery(
    warehouse: Warehouse, entity: Entity, load_id: str, staged: _StagedDelivery
) -> None:
    landing_table = warehouse.landing(entity)
    quarantine_table = warehouse.quarantine(entity)
    if staged.rows_rejected or load_id in quarantine_table.parts():
        quarantine_table.commit(staged.quarantine, drop=[load_id])
    if staged.landing:
        landing_table.commit(
            staged.landing,
            drop=landing_table.parts("" if entity.load_type == "full" else load_id),
        )
