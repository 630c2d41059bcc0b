"""Named query discovery."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flowlake.queries import (
    detection,
    exploration,
    ingestion,
    lake,
    preparation,
    streams,
    topics,
    traffic,
)

QUERY_MODULES = (
    ingestion,
    topics,
    streams,
    lake,
    preparation,
    exploration,
    traffic,
    detection,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
