"""A catalog of entity declarations, validated for consistency with each other."""

from __future__ import annotations

import tomllib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from graphlib import CycleError, TopologicalSorter
from importlib.resources import files
from importlib.resources.abc import Traversable

from dropvault.model.entity import DeclarationError, Entity, parse_entity
from dropvault.model.vault_tables import VaultTable, vault_tables


class Model:
    """Declared entities in dependency order, and the vault tables loaded from them."""

    def __init__(self, entities: Iterable[Entity]):
        entities = sorted(entities, key=lambda entity: entity.name)
        self._hub_owners = {entity.hub: entity for entity in entities if entity.hub}
        errors = list(self._faults(entities))
        if errors:
            raise DeclarationError(errors)
        self._entities = self._parents_first(entities)
        self._tables = {
            table.name: table
            for entity in self.declared
            for table in vault_tables(entity)
        }

    def __getitem__(self, name: str) -> Entity:
        if name not in self._entities:
            raise DeclarationError([f"no entity '{name}' is declared"])
        return self._entities[name]

    @property
    def declared(self) -> list[Entity]:
        """All entities, including disabled ones."""
        return list(self._entities.values())

    def entities(self, names: Iterable[str] | None = None) -> list[Entity]:
        """Return exactly the named entities, or all enabled ones by default, with parents before dependents."""
        if names is None:
            return [entity for entity in self.declared if entity.enabled]
        requested_names = {self[name].name for name in names}
        return [entity for entity in self.declared if entity.name in requested_names]

    def hub_owner(self, hub: str) -> Entity:
        """Return the entity whose business keys are stored in the given hub."""
        return self._hub_owners[hub]

    def vault_table(self, name: str) -> VaultTable:
        """Look up a hub, link or satellite by name."""
        return self._tables[name]

    def feeding(self, tables: Iterable[str]) -> set[str]:
        """Return the names of the source entities for the given vault tables."""
        return {self._tables[name].entity.name for name in tables}

    def vault_tables(
        self, entity_names: Iterable[str] | None = None, kind: str | None = None
    ) -> list[VaultTable]:
        """Return the tables of the named entities (all enabled ones by default), optionally filtered by kind."""
        sources = {entity.name for entity in self.entities(entity_names)}
        return [
            table
            for table in self._tables.values()
            if table.entity.name in sources and kind in (None, table.kind)
        ]

    def _faults(self, entities: list[Entity]) -> Iterator[str]:
        name_counts = Counter(entity.name for entity in entities)
        name_counts.update(
            table.name for entity in entities for table in vault_tables(entity)
        )
        yield from (
            f"'{name}' is declared more than once"
            for name, count in name_counts.items()
            if count > 1
        )
        for entity in entities:
            for hub, columns in entity.references.items():
                parent = self._hub_owners.get(hub)
                if parent is None:
                    yield f"{entity.name}: no entity feeds the hub '{hub}'"
                elif list(entity.typed(columns).values()) != list(
                    parent.typed(parent.key).values()
                ):
                    yield f"{entity.name}: the reference to {hub} doesn't have the types of that hub's key"
                elif entity.enabled and not parent.enabled:
                    yield f"{entity.name}: refers to the disabled entity '{parent.name}'"

    def _parents_first(self, entities: list[Entity]) -> dict[str, Entity]:
        by_name = {entity.name: entity for entity in entities}
        parents = {
            entity.name: [self._hub_owners[hub].name for hub in entity.references]
            for entity in entities
        }
        try:
            return {
                name: by_name[name]
                for name in TopologicalSorter(parents).static_order()
            }
        except CycleError as error:
            raise DeclarationError(
                [f"references form a cycle: {' -> '.join(error.args[1])}"]
            ) from None


def read_model(directory: Traversable) -> Model:
    """Read every ``*.toml`` declaration in a directory, reporting the errors from all files together."""
    entities, errors = [], []
    for file in sorted(directory.iterdir(), key=lambda file: file.name):
        if not file.name.endswith(".toml"):
            continue
        try:
            entities.append(
                parse_entity(tomllib.loads(file.read_text(encoding="utf-8")))
            )
        except tomllib.TOMLDecodeError as error:
            errors.append(f"{file.name}: {error}")
        except DeclarationError as error:
            errors.extend(error.faults)
    if errors:
        raise DeclarationError(errors)
    return Model(entities)


@cache
def sales_model() -> Model:
    """Load the sales order warehouse model bundled with the library."""
    return read_model(files("dropvault.model") / "sales")
