"""Small tables built in the tests, written as Parquet folders like the real ones."""

from __future__ import annotations

import hashlib
import os
import tempfile

from gitloom.sources.tables import schema


def hexid(text: str) -> str:
    """A stable 40-digit object id for a made-up name."""
    return hashlib.sha1(text.encode()).hexdigest()


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table with its declared schema to a fresh folder; returns the folder."""
    root = tempfile.mkdtemp(prefix="gitloom-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema(name)).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def commit(repo: str, cid: str, parents: list[str], t: int = 0, tree: str | None = None, message: str = "m"):
    return (repo, cid, tree or hexid("tree-" + cid), parents, "a", "a@x", "c", "c@x", t, 0, message)
