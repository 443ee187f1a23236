"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from obsflow.queries import (
    climate,
    estimates,
    ingestion,
    learning,
    loading,
    places,
    quality,
    reports,
    streams,
    upkeep,
)

TOPICS = (
    ingestion,
    loading,
    reports,
    upkeep,
    quality,
    climate,
    places,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
