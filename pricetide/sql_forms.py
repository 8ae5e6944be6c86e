"""Reference DuckDB SQL that the tests use to verify the results of the named queries.

Each statement is in a ``.sql`` file named after its query, next to the query's code, and favors
clarity over speed. It selects from the input tables and references other statements as ``${name}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def has_sql_form(name: str) -> bool:
    """Return whether the query has reference SQL. Samples, estimates and models have none."""
    return name in _find_sql_files()


def load_sql_form(name: str) -> str:
    """Load a query's reference SQL as a self-contained statement over the input tables."""
    return expand_sql_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql_references(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the referenced statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_form(match[1])})", statement
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}
