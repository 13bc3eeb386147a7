"""Predefined queries and jobs over a folder of input tables.

Each is a function `(spark, data_dir) -> DataFrame`. Those that write files also take `output`, which
defaults to a new folder under `spark.checkpoint.dir`. When a rerun can't overwrite a result, it
writes the next `version=N` alongside it, and the highest version is the current one.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellmill.queries import (
    classification,
    evaluation,
    features,
    labels,
    markers,
    quality,
    streams,
)

QUERY_MODULES = [
    quality,
    features,
    labels,
    markers,
    classification,
    evaluation,
    streams,
]


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
