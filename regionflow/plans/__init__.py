"""Jobs composed from the operators: loads, case series, audits and vaccine metrics.

Next to the jobs, ``sql/<job>.sql`` states in plain SQL (DuckDB dialect, one
view per feed table) what a job returns, for checking the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The SQL statement of what job ``name`` computes, or raise ``FileNotFoundError``."""
    path = resources.files("regionflow.plans").joinpath("sql", f"{name}.sql")
    if not path.is_file():
        raise FileNotFoundError(name)
    return path.read_text(encoding="utf-8")


def sql_statement_names() -> list[str]:
    """Names of all jobs that come with a SQL statement."""
    folder = resources.files("regionflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
