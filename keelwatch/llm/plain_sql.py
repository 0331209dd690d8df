"""Reference implementations of the exact-result queries in plain DuckDB SQL, not built for scale.

The statements compare full strings where the operators compare hashes, and assume unique ids.
The tests check each query in `queries` against the SQL statement of the same name.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the statement in `<name>.sql`, which refers to its input tables by name."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
