"""Reference DuckDB SQL for the entry points, used by the tests to cross-check results."""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_sql_files(parts: bool) -> dict[str, str]:
    """Load the SQL files from ``sql/parts`` if ``parts`` is set, else from the per-module folders."""
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for folder in (files(__package__) / "sql").iterdir()
        if (folder.name == "parts") == parts
        for file in folder.iterdir()
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of the entry points that have a SQL statement."""
    return sorted(_load_sql_files(parts=False))


def render_statement(name: str) -> str:
    """Render a SQL statement or fragment, recursively expanding ``{{other}}`` includes.

    The SQL expects views named after the tables.
    """
    template = (
        _load_sql_files(parts=False).get(name) or _load_sql_files(parts=True)[name]
    )
    return _INCLUDE_PATTERN.sub(lambda match: render_statement(match[1]), template)
