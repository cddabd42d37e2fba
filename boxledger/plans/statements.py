"""DuckDB SQL equivalents of the plans, written against views named after the tables.

`sql/<plan>.sql` holds the SQL for that plan. A `{name}` placeholder expands to the query in `sql/shared/<name>.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_all_statements() -> dict[str, str]:
    """Return all SQL statements keyed by plan name, with their placeholders expanded."""
    paths = sorted(
        (path for path in _SQL_DIR.iterdir() if path.name.endswith(".sql")),
        key=lambda path: path.name,
    )
    return {
        path.name.removesuffix(".sql"): _expand_shared_queries(path.read_text("utf-8"))
        for path in paths
    }


def _expand_shared_queries(sql: str) -> str:
    def load_shared_query(placeholder: re.Match) -> str:
        return _expand_shared_queries(
            (_SQL_DIR / "shared" / f"{placeholder[1]}.sql").read_text("utf-8")
        )

    return re.sub(r"\{([a-z_]+)\}", load_shared_query, sql)
