"""Archive job registry. A job is any public function taking ``(spark, folder)`` in a package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "landing",
    "vault",
    "star",
    "quality",
    "reports",
    "streaming",
    "learning",
)


def get_archive_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name, in layer order. Additional job parameters, such as ``load_id``, all have defaults."""
    return {
        name: job
        for package in PACKAGES
        for name, job in vars(import_module(f"dropvault.{package}.queries")).items()
        if inspect.isfunction(job)
        and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]
    }
