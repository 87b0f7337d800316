"""Hub, link and satellite definitions derived from an entity declaration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from dropvault.model.entity import TECHNICAL_COLUMNS, Entity

HUB, LINK, SATELLITE = "hub", "link", "satellite"

_LOAD_METADATA_COLUMNS = {
    name: TECHNICAL_COLUMNS[name]
    for name in ("load_id", "load_dts", "record_source", "load_row")
}


@dataclass(frozen=True)
class VaultTable:
    """An insert-only table loaded from one entity. ``parents`` maps each foreign hash key to the table it references.

    Every table stores its business key alongside the hash key. Hashes are random, so they compress poorly, prevent
    file skipping, and cost more to shuffle than to recompute. Rows are therefore shuffled and joined on their
    ``identity`` columns, and hashed at write time.
    """

    name: str
    kind: str
    entity: Entity
    hash_key: str
    parents: Mapping[str, str]

    @property
    def business_key(self) -> dict[str, str]:
        """The input columns of the hash key, with their types."""
        return self.entity.typed(self.entity.hash_keys[self.hash_key])

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that are equal across all rows sharing a hash key."""
        return self.entity.identity(self.hash_key)

    @property
    def required_keys(self) -> list[dict[str, str]]:
        """The keys that must not be entirely null for a row to be stored.

        For a link, these are each parent key and each dependent child key column; otherwise, the business key.
        """
        if self.kind != LINK:
            return [self.business_key]
        parent_keys = [self.entity.hash_keys[hash_key] for hash_key in self.parents]
        return [
            self.entity.typed(key)
            for key in (*parent_keys, *([name] for name in self.own_key))
        ]

    @property
    def own_key(self) -> list[str]:
        """The business key columns not inherited from a parent, e.g. a hub's full key or a link's line number."""
        inherited = {
            name
            for hash_key in self.parents
            for name in self.entity.hash_keys[hash_key]
        }
        return [name for name in self.business_key if name not in inherited]

    @property
    def columns(self) -> dict[str, str]:
        """All stored columns with their types."""
        keys = {
            **dict.fromkeys([self.hash_key, *self.parents], "string"),
            **self.business_key,
        }
        if self.kind != SATELLITE:
            return {**keys, **_LOAD_METADATA_COLUMNS}
        attributes = self.entity.typed(self.entity.attributes)
        return {
            **keys,
            self.entity.hashdiff: "string",
            **attributes,
            "effective_from": "date",
            **TECHNICAL_COLUMNS,
        }

    @property
    def shown_columns(self) -> list[str]:
        """The standard Data Vault columns, excluding those used only for joins, ordering and lineage."""
        hidden = {*self.business_key, "load_id", "source_file", "load_row"} - set(
            self.own_key
        )
        return [name for name in self.columns if name not in hidden]


def vault_tables(entity: Entity) -> list[VaultTable]:
    """Return an entity's target tables: its primary hub or link, its reference links and its satellite."""
    if entity.hub:
        primary = VaultTable(f"hub_{entity.hub}", HUB, entity, entity.hash_key, {})
        links = [
            _build_link_table(entity, f"{entity.hub}_{parent}", (entity.hub, parent))
            for parent in entity.references
        ]
    else:
        primary = _build_link_table(entity, entity.link, tuple(entity.references))
        links = []
    satellite = VaultTable(
        f"sat_{entity.subject}",
        SATELLITE,
        entity,
        entity.hash_key,
        {entity.hash_key: primary.name},
    )
    return [primary, *links, satellite]


def _build_link_table(
    entity: Entity, subject: str, hubs: tuple[str, ...]
) -> VaultTable:
    return VaultTable(
        f"lnk_{subject}",
        LINK,
        entity,
        f"hk_{subject}",
        {f"hk_{hub}": f"hub_{hub}" for hub in hubs},
    )
