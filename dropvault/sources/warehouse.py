"""Warehouse storage layout."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dropvault.model import Entity, Model, sales_model
from dropvault.session import create_scratch_folder
from dropvault.sources.tables import Table
from dropvault.storage import Folder, Journal

AUDIT_COLUMNS = {
    "audit_id": "bigint",
    "load_id": "string",
    "entity": "string",
    "layer": "string",
    "status": "string",
    "rows_loaded": "bigint",
    "rows_rejected": "bigint",
    "file_name": "string",
    "start_ts": "timestamp_ntz",
    "end_ts": "timestamp_ntz",
    "run_id": "string",
}

QUARANTINE_COLUMNS = {
    "load_id": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
    "reason": "string",
    "column_name": "string",
}

PARKING_COLUMNS = {
    "reason": "string",
    "column_name": "string",
    "released_load_id": "string",
    "superseded": "boolean",
}


class VaultIncrement(NamedTuple):
    """Vault ``rows`` not yet processed by a mart, by table. If ``continues`` is false, these are the full tables."""

    rows: dict[str, DataFrame]
    continues: bool


class Warehouse:
    """All tables under one root folder, with one subfolder per layer. All state is persisted in storage."""

    def __init__(
        self, spark: SparkSession, root: str | Folder, model: Model | None = None
    ):
        self.spark = spark
        self.root = Folder(spark, str(root))
        self.model = model or sales_model()

    @classmethod
    def scratch(cls, spark: SparkSession, model: Model | None = None) -> Warehouse:
        """Create an empty temporary warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), model)

    @property
    def audit(self) -> Table:
        """The load audit table, with one row per attempt to land a delivery."""
        return Table(self.root / "control" / "load_audit", AUDIT_COLUMNS)

    def landing(self, entity: Entity) -> Table:
        """Return an entity's landing table of typed source rows. Each part name starts with its load ID."""
        return Table(self.root / "landing" / entity.name, entity.landing_columns)

    def landed_loads(self, entity: Entity) -> list[str]:
        """Return the load IDs in an entity's landing table, including empty loads, oldest first."""
        return sorted({part.partition("-")[0] for part in self.landing(entity).parts()})

    def parked(self, entity: Entity) -> Table:
        """Return the table of an entity's rows that were held back from the vault in their original load."""
        return Table(
            self.root / "parked" / entity.name, entity.landing_columns | PARKING_COLUMNS
        )

    def quarantine(self, entity: Entity) -> Table:
        """Return an entity's quarantine table of invalid lines, with one part per load."""
        return Table(self.root / "quarantine" / entity.name, QUARANTINE_COLUMNS)

    def vault(self, name: str) -> Table:
        """Return a hub, link or satellite table defined in the model."""
        return Table(self.root / "vault" / name, self.model.vault_table(name).columns)

    def vault_tables(self, entities: Iterable[str] | None = None) -> list[Table]:
        """Return the vault tables loaded from ``entities``, defaulting to all enabled entities."""
        return [self.vault(table.name) for table in self.model.vault_tables(entities)]

    def business_vault(self, name: str) -> Table:
        """Return a table derived from the vault history and stored alongside it, such as a same-as link."""
        return Table(self.root / "business_vault" / name)

    def mart(self, name: str) -> Table:
        """Return an analyst-facing dimension, fact or summary table."""
        return Table(self.root / "mart" / name)

    @contextmanager
    def vault_news(
        self, mart: str, inputs: Iterable[str], full_refresh: bool = False
    ) -> Iterator[VaultIncrement]:
        """Yield the rows added to the ``inputs`` vault tables since this block last succeeded for ``mart``.

        If a previously processed part is missing, such as after a full refresh or a replaced load, yield all rows.
        """
        journal = Journal(self.root / "control" / "inputs_seen" / mart)
        parts, processed = {
            name: self.vault(name).parts() for name in inputs
        }, journal.latest()
        if (
            full_refresh
            or not processed
            or any(set(processed[name]) - set(parts[name]) for name in parts)
        ):
            processed = {}
        new_rows = {
            name: self.vault(name).read(set(parts[name]) - set(processed.get(name, ())))
            for name in parts
        }
        yield VaultIncrement(new_rows, continues=bool(processed))
        journal.add(parts)

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location where a stream tracks the input it has applied to this warehouse."""
        return f"{self.root}/control/streams/{name}"

    def read_landing(
        self, load_id: str, entities: Iterable[str] | None = None
    ) -> dict[str, DataFrame]:
        """Read one load's landing rows by entity, scanning only its files. An unknown load returns no rows."""
        tables = {
            entity.name: self.landing(entity)
            for entity in self.model.entities(entities)
        }
        return {
            name: table.read(table.parts(load_id)) for name, table in tables.items()
        }

    def read_vault(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read current snapshots of the named vault tables, defaulting to those of all enabled entities."""
        tables = self.vault_tables() if names is None else map(self.vault, names)
        return {table.name: table.read() for table in tables}

    def read_mart(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read current snapshots of the named mart tables."""
        return {name: self.mart(name).read() for name in names}

    def stored_tables(self) -> dict[str, Table]:
        """Return all committed tables, keyed by names such as ``landing_orders``, ``hub_order`` and ``dim_date``."""
        tables = {}
        for commits_path in (self.root / "*" / "*" / "_commits").matches():
            layer, name = commits_path.split("/")[-3:-1]
            is_entity_layer = layer in ("landing", "quarantine", "parked")
            tables[f"{layer}_{name}" if is_entity_layer else name] = Table(
                self.root / layer / name
            )
        return {name: table for name, table in tables.items() if table.exists()}
