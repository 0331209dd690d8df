"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

The tests compare each Spark query with its reference SQL. A statement reads the extracts by table
name and can include another statement as a subquery with a `${name}` placeholder.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def plain_sql(name: str) -> str:
    """Load `<name>.sql` and recursively expand its includes."""
    for query_dir in files(__package__).iterdir():
        if (sql_file := query_dir / f"{name}.sql").is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return _INCLUDE_PATTERN.sub(lambda match: f"(\n{plain_sql(match[1])})", sql)
    raise KeyError(name)
