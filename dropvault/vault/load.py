"""Load landed data into the vault tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dropvault.model import VaultTable
from dropvault.session import run_concurrently
from dropvault.sources.archive import Archive
from dropvault.sources.warehouse import Warehouse
from dropvault.vault.increments import new_rows, repeated_keys, view

log = logging.getLogger(__name__)


def load_vault(
    warehouse: Warehouse,
    landing: Mapping[str, DataFrame],
    load_id: str | None = None,
    tables: Iterable[str] | None = None,
    full_refresh: bool = False,
    partial: bool = False,
) -> None:
    """Append new rows from ``landing`` (DataFrames by entity name) to all its vault tables, or only to ``tables``.

    If ``load_id`` is given, only that load is staged. Otherwise all loads are processed in one pass, producing the
    same history as loading month by month. ``full_refresh`` overwrites the tables, ignoring their existing contents.
    ``partial`` is for incomplete deliveries, and prefilters the stored rows by the incoming keys before comparing.

    Each table is compared only with its own contents and committed independently, so tables load concurrently and
    an interrupted run can be completed by rerunning it.
    """
    model = warehouse.model
    targets = (
        model.vault_tables(landing)
        if tables is None
        else [model.vault_table(name) for name in tables]
    )
    if load_id is not None:
        landing = {
            name: df.where(col("load_id") == load_id) for name, df in landing.items()
        }
    duplicate_filters = (
        {} if partial else repeated_keys((target.entity for target in targets), landing)
    )

    def load_table(target: VaultTable) -> None:
        table = warehouse.vault(target.name)
        landed = landing[target.entity.name]
        duplicate_filter = duplicate_filters.get(target.entity.name)
        if full_refresh or not table.exists():
            table.replace(new_rows(target, landed, repeated=duplicate_filter))
        else:
            table.append(
                new_rows(target, landed, table.read(), partial, duplicate_filter)
            )
        log.info("%s loaded", target.name)

    # Child entities are the largest and satellites are their widest tables, so start those first.
    run_concurrently(warehouse.spark, load_table, reversed(targets))


def build_vault_views(
    archive: Archive, tables: Sequence[str], by_hashdiff: bool = False
) -> dict[str, DataFrame]:
    """Build the named vault tables from all loads in an archive without persisting them.

    Attributes are compared column by column, which is cheaper than the hashdiff used by stored satellites. Results
    differ only if a string is '^^' or a '||' moves between columns; set ``by_hashdiff`` to match those cases too.
    """
    build_table = new_rows if by_hashdiff else view
    landing = archive.landing(archive.model.feeding(tables))
    targets = [archive.model.vault_table(name) for name in tables]
    views = run_concurrently(
        archive.spark,
        lambda target: build_table(target, landing[target.entity.name]),
        targets,
    )
    return dict(zip(tables, views))
