"""Independent SQL statements of what some jobs return, for checking them.

Each ``sql/<job>.sql`` file states a job's result in plain SQL over the raw
tables registered as views under their own names (``case_counts``,
``bike_trips``, ...). The statements are written for DuckDB, so the check runs
on a different engine from the one under test.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return resources.files("urbanmove.plans").joinpath("sql", f"{name}.sql").read_text()


def jobs_with_reference_sql() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files("urbanmove.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
