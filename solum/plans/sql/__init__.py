"""DuckDB SQL stating what a query returns, one ``<query>.sql`` file per query.

These files are independent statements of each query's result, used to check
the Spark jobs; the tables are visible as views named after them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """All SQL files of this folder, keyed by query name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
