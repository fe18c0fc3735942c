"""Reference SQL for the jobs, as DuckDB queries over the input tables.

Each file in ``sql/`` states in plain SQL what the job of the same name
returns, with every input table registered as a view under its own name.
The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return resources.files("edscoring.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("edscoring.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
