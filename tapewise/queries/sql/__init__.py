"""Reference implementations of the queries in plain DuckDB SQL, used as test oracles and not designed to scale.

Statements read the recorded tables by name and may also reference the CTEs in ``shared``.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)
# In dependency order: each CTE may reference the ones listed before it.
_SHARED_CTES = (
    "priced_ticks",
    "tradable_ticks",
    "arrival_minutes",
    "event_minutes",
    "crossings",
    "five_minute_returns",
    "peer_correlations",
    "payload_objects",
    "payload_fields",
    "tick_verdicts",
    "accepted_ticks",
    "message_minutes",
    "latest_published",
)


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(query_name: str) -> str:
    """Load a query's SQL statement and prepend the shared CTEs it depends on."""
    statement = f"SELECT * FROM (\n{_read(query_name)})"
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b{name}\b", " ".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS (\n{_read(f'shared/{name}')})")
    return f"WITH {', '.join(ctes)}\n{statement}" if ctes else statement


def _read(name: str) -> str:
    return _SQL_FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
