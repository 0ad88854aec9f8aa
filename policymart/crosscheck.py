"""DuckDB reference queries for validating the Spark jobs' results on small datasets.

Each statement is a file in the ``sql`` folder next to its job's code. Input tables are referenced
by name, and an ``{{other}}`` placeholder expands to the named statement in parentheses.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    paths = list(_PACKAGE.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"Expected one statement named {name}, found {len(paths)}")
    sql = paths[0].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)
