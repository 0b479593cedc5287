"""Reference SQL for the queries, written independently of the DataFrame code.

Each ``sql/<query>.sql`` states in plain SQL (DuckDB dialect) what the query
of the same name returns, over the raw tables registered as views under
their table names.  The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files("cohortkit.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("cohortkit.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
