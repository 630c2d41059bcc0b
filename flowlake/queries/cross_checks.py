"""Independently written DuckDB reference statements for cross-checking query results.

``<area>/<query>.sql`` defines one query over views named after the input tables. The ``.sql``
files in this folder are shared CTEs, which a statement includes by referencing them as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_QUERIES_DIR = Path(__file__).parent


def load_statements(folder: Path = _QUERIES_DIR) -> dict[str, str]:
    """Load each query's SQL statement under ``folder``, including the CTEs it depends on."""
    return {
        file.stem: prepend_ctes(_read(file)) for file in sorted(folder.glob("*/*.sql"))
    }


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` references, directly or transitively."""
    ctes = {file.stem: _read(file) for file in sorted(_QUERIES_DIR.glob("*.sql"))}
    required_ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name, cte in ctes.items():
            if name not in required_ctes and re.search(rf"(?:FROM|JOIN) {name}\b", sql):
                add_dependencies(cte)
                required_ctes[name] = cte

    add_dependencies(statement)
    if not required_ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{cte})" for name, cte in required_ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _read(file: Path) -> str:
    return file.read_text(encoding="utf-8")
