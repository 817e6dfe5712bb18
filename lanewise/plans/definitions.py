"""Reference SQL definitions of the queries, in DuckDB's dialect, over views named after the tables.

They express each result as directly as possible, joining and sorting whole tables, to provide an
independent check on the Spark plans. `{{name}}` includes the file of that name from `shared`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_sql_definition(query: Callable, name: str | None = None) -> str | None:
    """Load a query's reference SQL, or return None if it has no exact expected result.

    For an approximate query, the SQL for the exact values is stored under a different `name`.
    """
    file = files(query.__module__) / f"{name or query.__name__}.sql"
    return _expand_includes(file) if file.is_file() else None


def _expand_includes(file: Traversable) -> str:
    shared = files(__package__) / "shared"
    sql = file.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_includes(shared / f"{match[1]}.sql"),
        sql,
    )
