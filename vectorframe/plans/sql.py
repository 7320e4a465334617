"""DuckDB SQL that states what a job returns, kept beside the job as
``<job>.sql``.  The SQL reads the tables as views named after them; tests run
it over the same Parquet files and compare with the Spark result."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None
