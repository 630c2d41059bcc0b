"""Column name helpers. Names come from CSV headers and JSON keys and may contain any character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, translate


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier so dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_lake_name(name: Column) -> Column:
    """Lowercase a field name and replace spaces and slashes with underscores."""
    return lower(translate(name, " /", "__"))
