"""Parsing and validation of a single entity declaration."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

LOAD_TYPES = ("full", "append")

# Added to every landed row. source_row is the row number within a file; load_row spans all files in the delivery.
TECHNICAL_COLUMNS = {
    "load_id": "string",
    "load_dts": "timestamp_ntz",
    "record_source": "string",
    "source_file": "string",
    "source_row": "bigint",
    "load_row": "bigint",
}

_NAME = re.compile(r"[a-z][a-z0-9_]*")
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")
_PARSING_COLUMNS = (
    "entity",
    "file_name",
    "line_no",
    "line",
    "fault",
    "reason",
    "column_name",
)
_STAGING_COLUMNS = (
    "effective_from",
    "fingerprint",
    "position",
    "previous",
    "hk_.*",
    "hd_.*",
)
_RESERVED = re.compile(
    "|".join([*TECHNICAL_COLUMNS, *_PARSING_COLUMNS, *_STAGING_COLUMNS])
)
_REQUIRED = ("name", "load_type", "columns", "key")
_SETTINGS = {
    "name": str,
    "enabled": bool,
    "files": str,
    "record_source": str,
    "load_type": str,
    "hub": str,
    "link": str,
    "key": list,
    "hashdiff_exclude": list,
    "columns": dict,
    "references": dict,
}


class DeclarationError(ValueError):
    """Raised when declarations fail validation; ``faults`` lists every error found."""

    def __init__(self, errors: list[str]):
        super().__init__(
            "invalid declarations:\n" + "\n".join(f"  - {error}" for error in errors)
        )
        self.faults = errors


@dataclass(frozen=True, eq=False)
class Entity:
    """A source record type that is delivered monthly. Use ``parse_entity`` to build a validated instance.

    An entity with its own business key is loaded into a ``hub``, plus one link per reference. An associative entity
    is loaded into a ``link``: its key consists of references and, optionally, additional columns.
    In both cases the remaining columns are loaded into a satellite.
    """

    name: str
    load_type: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    hub: str | None = None
    link: str | None = None
    references: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    hashdiff_exclude: tuple[str, ...] = ()
    files: str | None = None
    record_source: str = "CSV"
    enabled: bool = True

    @property
    def subject(self) -> str:
        """The base name of the entity's hash columns and vault tables."""
        return self.hub or self.link

    @property
    def hash_key(self) -> str:
        return f"hk_{self.subject}"

    @property
    def hashdiff(self) -> str:
        return f"hd_{self.subject}"

    @property
    def reference_columns(self) -> tuple[str, ...]:
        return tuple(
            column for columns in self.references.values() for column in columns
        )

    @property
    def attributes(self) -> tuple[str, ...]:
        """The business columns that are not part of the key or a reference."""
        return tuple(
            column
            for column in self.columns
            if column not in (*self.key, *self.reference_columns)
        )

    @property
    def compared_attributes(self) -> tuple[str, ...]:
        """The attributes used for change detection; a change to any of them creates a new version."""
        return tuple(
            column for column in self.attributes if column not in self.hashdiff_exclude
        )

    @property
    def hash_keys(self) -> dict[str, tuple[str, ...]]:
        """A mapping from each hash key of a staged row to its ordered input columns."""
        keys = {self.hash_key: self.key}
        for parent, columns in self.references.items():
            if self.hub:
                keys[f"hk_{self.hub}_{parent}"] = (*self.key, *columns)
            keys[f"hk_{parent}"] = columns
        return keys

    @property
    def landing_columns(self) -> dict[str, str]:
        return {**self.columns, **TECHNICAL_COLUMNS}

    @property
    def file_pattern(self) -> str:
        """The glob for the entity's files in a drop. The default matches e.g. ``orders.csv``, ``orders_001.csv.gz``."""
        return self.files or self.name + "{,_[0-9]*}.csv{,.gz}"

    def identity(self, hash_key: str | None = None) -> tuple[str, ...]:
        """Return the columns that are equal across all rows sharing a hash key (by default, the entity's own).

        These are the business key columns, or the hash key itself if any of them is a string, since differently
        formatted strings can represent the same key.
        """
        hash_key = hash_key or self.hash_key
        columns = self.hash_keys[hash_key]
        return (hash_key,) if "string" in self.typed(columns).values() else columns

    def typed(self, names: Iterable[str]) -> dict[str, str]:
        """Map the given business column names to their data types."""
        return {name: self.columns[name] for name in names}


def parse_entity(declaration: Mapping[str, Any]) -> Entity:
    """Build an entity from its declaration, or raise a ``DeclarationError`` listing all validation errors."""
    settings = {
        name: value
        for name, value in declaration.items()
        if isinstance(value, _SETTINGS.get(name, ()))
    }
    errors = [
        *_validate_settings(declaration),
        *_validate_columns(settings),
        *_validate_column_roles(settings),
    ]
    if errors:
        raise DeclarationError(
            [f"{settings.get('name', 'entity')}: {error}" for error in errors]
        )
    return Entity(
        **{
            **settings,
            "key": tuple(settings["key"]),
            "hashdiff_exclude": tuple(settings.get("hashdiff_exclude", ())),
            "references": {
                hub: tuple(columns)
                for hub, columns in settings.get("references", {}).items()
            },
        }
    )


def _validate_settings(declaration: Mapping[str, Any]) -> Iterator[str]:
    yield from (
        f"'{name}' is required" for name in _REQUIRED if name not in declaration
    )
    for name, value in declaration.items():
        if name not in _SETTINGS:
            yield f"'{name}' is not a known setting"
        elif not isinstance(value, _SETTINGS[name]):
            yield f"'{name}' must be a {_SETTINGS[name].__name__}"
        elif name in ("name", "hub", "link") and not _NAME.fullmatch(value):
            yield f"{name} '{value}' must be a lower-case identifier"
        elif name == "load_type" and value not in LOAD_TYPES:
            yield f"load_type '{value}' must be one of {', '.join(LOAD_TYPES)}"
        elif name in ("columns", "key", "files", "record_source") and not value:
            yield f"'{name}' must not be empty"


def _validate_columns(declaration: Mapping[str, Any]) -> Iterator[str]:
    columns = declaration.get("columns", {})
    for name, data_type in columns.items():
        if not _NAME.fullmatch(name):
            yield f"column '{name}' must be a lower-case identifier"
        if _RESERVED.fullmatch(name):
            yield f"column '{name}' has a name that the warehouse uses itself"
        if not _is_supported_type(data_type):
            yield f"column '{name}' has type '{data_type}', not bigint, decimal(p,s), date or string"

    column_lists = {
        name: declaration[name]
        for name in ("key", "hashdiff_exclude")
        if name in declaration
    }
    column_lists |= {
        f"reference to {hub}": names
        for hub, names in declaration.get("references", {}).items()
    }
    for label, names in column_lists.items():
        if not isinstance(names, list) or not all(
            isinstance(name, str) for name in names
        ):
            yield f"{label} must be a list of column names"
            continue
        yield from (
            f"{label} names the undeclared column '{name}'"
            for name in names
            if name not in columns
        )
        if len(set(names)) < len(names):
            yield f"{label} names a column twice"


def _validate_column_roles(declaration: Mapping[str, Any]) -> Iterator[str]:
    key = declaration.get("key", [])
    references = declaration.get("references", {})
    ref_columns = [
        name
        for names in references.values()
        if isinstance(names, list)
        for name in names
    ]
    if ("hub" in declaration) == ("link" in declaration):
        yield "exactly one of 'hub' and 'link' is required"
    elif "link" in declaration:
        if len(key) < 2:
            yield "a link's key needs at least two columns"
        if not references:
            yield "a link needs a reference to a hub"
        yield from (
            f"a link's reference '{name}' must be part of its key"
            for name in ref_columns
            if name not in key
        )
    elif declaration["hub"] in references:
        yield "a hub cannot refer to itself"
    for name in declaration.get("hashdiff_exclude", []):
        if name in key or name in ref_columns:
            yield f"hashdiff_exclude names '{name}', which is not an attribute"


def _is_supported_type(data_type: Any) -> bool:
    if data_type in ("bigint", "date", "string"):
        return True
    decimal_match = _DECIMAL.fullmatch(str(data_type))
    return (
        bool(decimal_match)
        and max(int(decimal_match[2]), 1) <= int(decimal_match[1]) <= 38
    )
