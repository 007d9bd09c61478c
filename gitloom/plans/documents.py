"""Document jobs: commit and file documents, blob text, keywords, grams and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.checkpoints import work_dir
from gitloom.functions import grams
from gitloom.operators import documents as docs
from gitloom.operators import graph, trees
from gitloom.operators import history as hist
from gitloom.operators.catalog import mark_commits_indexed, pending_commits
from gitloom.sinks import json_lines
from gitloom.sources.tables import Tables, read_table, write_table


def commit_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each commit's time as RFC 3339 in its own offset."""
    return docs.commit_dates(Tables(spark, root).git_commits)


def commit_documents(spark: SparkSession, root: str) -> DataFrame:
    """The nested search document of every commit."""
    return docs.commit_documents(Tables(spark, root).git_commits)


def classify_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Text or binary flag and size of every blob."""
    return docs.blob_flags(Tables(spark, root).git_blobs)


def decode_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Every text blob decoded to a UTF-8 string."""
    return docs.blob_texts(Tables(spark, root).git_blobs)


def message_grams(spark: SparkSession, root: str) -> DataFrame:
    """The 3- and 4-grams of every commit message, in text order."""
    return graph.distinct_commits(Tables(spark, root).git_commits).select(
        "repo_id", "commit_id", grams("message").alias("grams")
    )


def file_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per text file at each tracked tip."""
    t = Tables(spark, root)
    return docs.file_documents(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs)


def upsert_file_docs(spark: SparkSession, root: str) -> DataFrame:
    """The file document store: one winning branch's document per file id."""
    t = Tables(spark, root)
    cands = docs.file_documents(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs)
    prio = docs.branch_priority(t.tracked_branches).withColumnRenamed("name", "branch")
    store = spark.createDataFrame([], "repo_id STRING, id STRING, path STRING, branch STRING, text STRING, changed_commit_id STRING, priority INT")
    return docs.upsert_file_docs(store, cands.join(prio, ["repo_id", "branch"]))


def file_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct identifiers of every winning file document."""
    t = Tables(spark, root)
    store = docs.winning_file_documents(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs)
    return docs.file_keywords(store)


def commit_documents_with_files(spark: SparkSession, root: str) -> DataFrame:
    """Commit documents with their changed files nested."""
    t = Tables(spark, root)
    changes = trees.commit_changes(t.git_commits, t.git_trees)
    return docs.commit_documents_with_files(t.git_commits, changes, t.git_blobs)


def file_documents_with_change_dates(spark: SparkSession, root: str) -> DataFrame:
    """Winning file documents with the true last-change commit and date."""
    t = Tables(spark, root)
    wins = docs.winning_candidates(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs)
    heads_blobs = wins.select("repo_id", F.col("branch").alias("name"), "path", "object_id")
    heads = graph.branch_heads(t.tracked_branches, t.remote_refs).join(
        heads_blobs.select("repo_id", "name").distinct(), ["repo_id", "name"], "left_semi"
    )
    changed = hist.changed_paths(hist.changes_with_parents(t.git_commits, t.git_trees, shallow_roots=True))
    last = hist.last_changes(heads_blobs, changed, heads, t.git_commits)
    return wins.select("repo_id", "id", "path", "branch").join(
        last.withColumnRenamed("name", "branch"), ["repo_id", "branch", "path"]
    ).select("repo_id", "id", "path", "branch", "changed_commit_id", "changed_date")


def upsert_commit_docs(spark: SparkSession, root: str) -> DataFrame:
    """The commit store after replacing the documents of every queued commit.

    The store starts with the documents of commits queued as Indexed; the batch
    holds the documents of every queued commit.
    """
    t = Tables(spark, root)
    all_docs = docs.commit_documents(t.git_commits)
    queue = t.commit_queue.select("repo_id", "id", "state")
    indexed = queue.where(F.col("state") == "Indexed").select("repo_id", "id").distinct()
    batch_keys = queue.where(F.col("state").isin("Indexed", "NotIndexed")).select("repo_id", "id").distinct()
    store = all_docs.join(indexed, ["repo_id", "id"], "left_semi")
    batch = all_docs.join(batch_keys, ["repo_id", "id"], "left_semi")
    return docs.upsert_commit_docs(store, batch)


def index_pending_commits(
    spark: SparkSession, root: str, out_root: str | None = None, store_root: str | None = None
) -> DataFrame:
    """Write the documents of every pending queued commit that exists and mark those commits Indexed.

    ``out_root`` gets the commit store (that of ``store_root``, if given, with
    the new documents) and then the queue.  Returns the new documents.
    """
    out_root = out_root or work_dir(spark, "pending-commits")
    t = Tables(spark, root)
    pending = pending_commits(t.commit_queue)
    batch = docs.commit_documents(t.git_commits).join(pending, ["repo_id", "id"], "left_semi")
    store = batch if store_root is None else docs.upsert_commit_docs(read_table(spark, store_root, "commit_docs"), batch)
    written = write_table(store, out_root, "commit_docs").join(pending, ["repo_id", "id"], "left_semi")
    done = written.select("repo_id", F.col("id").alias("commit_id"))
    write_table(mark_commits_indexed(t.commit_queue, done), out_root, "commit_queue")
    return written


def export_documents_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every commit document as a JSON line and return what was written, read back."""
    out_dir = out_dir or work_dir(spark, "commit-docs-json")
    rows = docs.commit_documents(Tables(spark, root).git_commits)
    json_lines.write_documents(rows, "commit", out_dir)
    return json_lines.read_documents(spark, out_dir)


def export_file_documents_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every winning file document as a JSON line and return what was written, read back."""
    out_dir = out_dir or work_dir(spark, "file-docs-json")
    t = Tables(spark, root)
    store = docs.winning_file_documents(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs)
    rows = store.select(
        "id",
        "repo_id",
        "path",
        "text",
        F.lit(None).cast("string").alias("keywords"),
        "changed_commit_id",
        F.lit(None).cast("string").alias("changed_date"),
    )
    json_lines.write_documents(rows, "file", out_dir)
    return json_lines.read_documents(spark, out_dir)


def index_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Size of each repository's share of the index: (repo_id, commit_docs, file_docs, text_chars).

    Commit documents count distinct commits; file documents are the winning
    documents at the tracked tips and ``text_chars`` their decoded length in
    code points, for sizing the search server.
    """
    t = Tables(spark, root)
    commits = graph.distinct_commits(t.git_commits).groupBy("repo_id").agg(F.count(F.lit(1)).alias("commit_docs"))
    store = docs.winning_file_documents(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs)
    files = store.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("file_docs"), F.sum(F.char_length("text")).cast("bigint").alias("text_chars")
    )
    return commits.join(files, "repo_id", "full_outer").select(
        "repo_id",
        F.coalesce("commit_docs", F.lit(0)).cast("bigint").alias("commit_docs"),
        F.coalesce("file_docs", F.lit(0)).cast("bigint").alias("file_docs"),
        F.coalesce("text_chars", F.lit(0)).cast("bigint").alias("text_chars"),
    )
