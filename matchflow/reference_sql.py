"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``operators/sql/<job>.sql`` file is a DuckDB query over the input tables
registered as views under their own names; the test suite runs it next to the
Spark job and compares the rows. Files starting with an underscore are shared
fragments, not queries.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files("matchflow.operators") / "sql"
    out: dict[str, str] = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
