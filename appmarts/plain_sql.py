"""Reference SQL implementations of the jobs, in DuckDB's dialect.

A ``NAME.sql`` file next to a job expresses the same logic as simply as possible, ignoring
scalability, and the tests compare the two results. Statements reference input tables by name, and
a ``{{NAME}}`` placeholder expands to another statement as a subquery.
"""

import functools
import re
from pathlib import Path


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statements() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_find_sql_files())


def render_statement(name: str) -> str:
    """Return a runnable statement with its placeholders recursively expanded into subqueries."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
