"""Reference SQL of the queries that plain SQL can state, kept as ``<query>.sql`` files beside this module.

Each file is DuckDB SQL over the study's tables registered as views under their table names. The
tests run it and compare its rows with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name → SQL text for every ``.sql`` file of this package."""
    folder = resources.files(__package__)
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}
