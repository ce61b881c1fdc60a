"""Reference SQL shipped with the queries, for checking them against another engine.

Each ``<name>.sql`` beside a query's code states in DuckDB SQL, over the source tables
registered as views under their own names, what that query returns with default parameters.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("tickerlake.plans", "tickerlake.operators", "tickerlake.sinks")


def reference_sql() -> dict[str, str]:
    """Every shipped reference query, by query name."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
