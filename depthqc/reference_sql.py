"""Reference SQL for the jobs whose result plain SQL can state.

Each ``operators/sql/<job>.sql`` file is a DuckDB query over the deployment
tables registered as views under their names.  The tests run every job
against its SQL on small tables to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("depthqc.operators") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }


REFERENCE_SQL: dict[str, str] = _load()
