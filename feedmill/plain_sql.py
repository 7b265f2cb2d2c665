"""Reference implementations of the queries in plain SQL.

In each package, ``sql/<query>.sql`` defines a query's expected result in DuckDB SQL, ignoring scale and
streaming. The statements document the exact semantics, and the tests compare the Spark jobs against them. They
read the datasets in a data directory as views, and ``$name`` is a placeholder for the subquery in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its subquery placeholders."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)


def has_statement(name: str) -> bool:
    return name in _SQL_FILES
