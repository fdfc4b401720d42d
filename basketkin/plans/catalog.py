"""Job registry for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_MODULES = (
    "stages",
    "publishing",
    "upkeep",
    "audits",
    "counts",
    "reports",
    "variants",
    "selling",
    "ranging",
    "pricing",
    "networks",
    "estimates",
    "learning",
    "streams",
    "steps",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in a job module, keyed by name."""
    modules = [importlib.import_module(f"{__package__}.{name}") for name in JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
