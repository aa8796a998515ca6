"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from turnout.plans import (
    ingest,
    interests,
    learning,
    people,
    refresh,
    reporting,
    search,
    steps,
    streams,
    supply,
)

JOB_MODULES = (
    ingest,
    interests,
    search,
    people,
    reporting,
    refresh,
    supply,
    streams,
    learning,
    steps,
)


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions defined in job modules, by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if _is_job(member) and member.__module__ == module.__name__
    }
