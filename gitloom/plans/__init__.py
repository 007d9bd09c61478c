"""Jobs over a folder of tables.

Each job is a function ``job(spark, root, **parameters) -> DataFrame`` that
reads the tables it needs from ``root`` (one ``<name>.parquet`` per table, read
with its declared schema) and returns its result lazily.  Parameters have
defaults so that every job can run over a folder as it is.

Some jobs come with a reference statement in DuckDB's SQL dialect, kept as a
``.sql`` file beside the job's module and named after the job.  Those
statements state what the job returns over the same tables (registered as
views under their table names) and are what the tests compare the jobs with.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement for job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def has_reference_sql(name: str) -> bool:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").is_file()
