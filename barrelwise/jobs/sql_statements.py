"""DuckDB statements that state what some jobs return, kept beside the jobs.

Each ``sql/<job>.sql`` file computes the result of the job of the same name over
the landed tables (registered as views under their table names).  The tests run
them with DuckDB and compare the Spark result with them.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    root = resources.files("barrelwise.jobs") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(root.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
