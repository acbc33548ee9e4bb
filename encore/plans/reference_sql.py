"""DuckDB statements that state what some jobs return, over views named after the tables.

They are the executable specification the tests compare the Spark jobs with.
Each lives in ``plans/sql/<job>.sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files("encore.plans").joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def reference_jobs() -> list[str]:
    folder = resources.files("encore.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
