"""JSON lines for a search server's bulk loader.

Each line is one object ``{"doc_type": ..., "id": ..., "repo_id": ...,
"document": {...}}``.  Every field of the document is written, a null as
``null``; strings are escaped by Spark's JSON writer, so parsing a line gives
back the exact text, control characters and all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def document_lines(rows: DataFrame, doc_type: str) -> DataFrame:
    """(value) with one JSON line per row; ``rows`` must have ``id`` and ``repo_id``."""
    body = F.struct(*[F.col(c) for c in rows.columns])
    line = F.struct(
        F.lit(doc_type).alias("doc_type"),
        F.col("id").alias("id"),
        F.col("repo_id").alias("repo_id"),
        body.alias("document"),
    )
    return rows.select(F.to_json(line, KEEP_NULLS).alias("value"))


def write_documents(rows: DataFrame, doc_type: str, out_dir: str) -> None:
    """Write the documents as a folder of JSON-lines text files (the folder must be new)."""
    document_lines(rows, doc_type).write.mode("errorifexists").text(out_dir)


def read_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """(doc_type, repo_id, id, json) per line written by ``write_documents``."""
    lines = spark.read.text(out_dir)
    return lines.select(
        F.get_json_object("value", "$.doc_type").alias("doc_type"),
        F.get_json_object("value", "$.repo_id").alias("repo_id"),
        F.get_json_object("value", "$.id").alias("id"),
        F.get_json_object("value", "$.document").alias("json"),
    )
