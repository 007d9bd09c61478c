"""Declared schemas and loaders for every table the indexer reads or writes.

Nothing is inferred: each table is read with its declared ``StructType`` so a
column that drifts in type fails loudly instead of silently changing a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas, as Spark DDL.
SCHEMAS: dict[str, str] = {
    # git objects, as a mirror reader lists them
    "git_commits": (
        "repo_id STRING, commit_id STRING, tree_id STRING, parent_ids ARRAY<STRING>, "
        "author_name STRING, author_email STRING, committer_name STRING, "
        "committer_email STRING, epoch_seconds BIGINT, offset_minutes INT, message STRING"
    ),
    "git_trees": (
        "repo_id STRING, tree_id STRING, name BINARY, kind STRING, object_id STRING, mode STRING"
    ),
    "git_blobs": "blob_id STRING, content BINARY",
    "git_refs": "repo_id STRING, branch STRING, commit_id STRING",
    "remote_refs": "repo_id STRING, branch STRING, commit_id STRING",
    # indexer state
    "repositories": (
        "id STRING, uri STRING, path STRING, sync_state STRING, added_datetime TIMESTAMP, "
        "fetched_datetime TIMESTAMP, indexed_datetime TIMESTAMP"
    ),
    "tracked_branches": "repo_id STRING, name STRING, indexed_commit_id STRING, priority INT",
    "commit_queue": "id STRING, repo_id STRING, state STRING",
    "file_queue": (
        "repo_id STRING, branch STRING, path STRING, changed_commit_id STRING, "
        "indexed_commit_id STRING"
    ),
    # requests, probes and the update stream
    "repo_requests": (
        "request_id BIGINT, uri STRING, branches ARRAY<STRING>, path STRING, "
        "requested_at TIMESTAMP"
    ),
    "mirror_probes": "repo_id STRING, present BOOLEAN, readable BOOLEAN, probed_at TIMESTAMP",
    "ref_updates": (
        "update_id BIGINT, repo_id STRING, branch STRING, commit_id STRING, seq BIGINT, "
        "pushed_at TIMESTAMP"
    ),
    # the history laid out in lines of first parents, kept from one indexing run to the next
    "history_places": "repo_id STRING, commit_id STRING, line STRING, place BIGINT",
    "history_links": "repo_id STRING, line STRING, place BIGINT, to_line STRING, to_place BIGINT",
    # search documents
    "commit_docs": (
        "repo_id STRING, id STRING, parents ARRAY<STRUCT<id: STRING>>, "
        "author STRUCT<name: STRING, email: STRING>, "
        "committer STRUCT<name: STRING, email: STRING>, commit_date STRING, message STRING"
    ),
    "file_docs": (
        "repo_id STRING, id STRING, path STRING, branch STRING, text STRING, "
        "keywords STRING, changed_commit_id STRING, changed_date STRING"
    ),
}

STATE_TABLES = ("repositories", "tracked_branches", "commit_queue", "file_queue")


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark would find the path; one without a scheme lies on the default file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    With ``missing_ok`` an absent table loads as an empty frame of the same
    schema, which is how a brand-new catalog starts.
    """
    path = table_path(root, name)
    if missing_ok and not _exists(spark, path):
        return spark.createDataFrame([], schema(name))
    return spark.read.schema(schema(name)).parquet(path)


def read_parquet_as(spark: SparkSession, root: str, name: str, columns: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the given columns (DDL)."""
    return spark.read.schema(columns).parquet(table_path(root, name))


def write_table(df: DataFrame, out_root: str, name: str) -> DataFrame:
    """Write one table into a fresh folder and return it read back."""
    path = table_path(out_root, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).git_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        missing_ok = name in STATE_TABLES
        return read_table(self.spark, self.root, name, missing_ok=missing_ok)
