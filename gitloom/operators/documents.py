"""Search documents for commits and files.

A commit document holds ordered parents, author, committer, date and the
whole message.  A file document holds a text blob at a tracked branch tip with
its path and id.  When several tracked branches hold the same file id, one
branch wins: the greatest ``priority`` value (a branch stored with several
priorities takes its lowest), ties to the name last in byte order.

Blob content is the largest column, so it is read late: candidates and winners
are chosen on ids and flags, and only winners' bytes are joined and decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gitloom.functions import decode_text, file_id, is_binary, is_valid_text, keywords, rfc3339
from gitloom.operators.graph import distinct_commits
from gitloom.operators.trees import tip_blobs


# Rows that share one copy of a blob's text in a join.
ROWS_TO_A_TEXT = 1000


def person(name: str, email: str):
    return F.struct(F.col(name).alias("name"), F.col(email).alias("email"))


def commit_documents(git_commits: DataFrame) -> DataFrame:
    """One nested document per (repo_id, commit_id); text verbatim, nulls kept."""
    return distinct_commits(git_commits).select(
        "repo_id",
        F.col("commit_id").alias("id"),
        F.transform("parent_ids", lambda p: F.struct(p.alias("id"))).alias("parents"),
        person("author_name", "author_email").alias("author"),
        person("committer_name", "committer_email").alias("committer"),
        rfc3339("epoch_seconds", "offset_minutes").alias("commit_date"),
        "message",
    )


def commit_dates(git_commits: DataFrame) -> DataFrame:
    return distinct_commits(git_commits).select(
        "repo_id", "commit_id", rfc3339("epoch_seconds", "offset_minutes").alias("commit_date")
    )


def blob_flags(git_blobs: DataFrame) -> DataFrame:
    """(blob_id, is_binary, size), one row per blob id.

    Flags are computed before the dedup shuffle, so only ids and flags move.
    """
    return git_blobs.select(
        "blob_id", is_binary("content").alias("is_binary"), F.octet_length("content").cast("bigint").alias("size")
    ).dropDuplicates(["blob_id"])


def wanted_flags(git_blobs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(blob_id, is_binary, size) of the ``wanted`` ids (column blob_id).

    Flags are computed inside the scan and only ids and flags are shuffled:
    the blob bytes never leave the task that read them.
    """
    return blob_flags(git_blobs).join(wanted.select("blob_id").distinct(), "blob_id", "left_semi")


def blob_texts(git_blobs: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """(blob_id, text, valid) for text blobs, optionally only the ``wanted`` ids."""
    blobs = git_blobs.where(~is_binary("content"))
    if wanted is not None:
        blobs = blobs.join(wanted.select("blob_id").distinct(), "blob_id", "left_semi")
    return (
        blobs.dropDuplicates(["blob_id"])
        .select("blob_id", decode_text("content").alias("text"), is_valid_text("content").alias("valid"))
    )


def branch_priority(tracked_branches: DataFrame) -> DataFrame:
    """(repo_id, name, priority): a branch stored with several priorities takes its lowest."""
    return tracked_branches.groupBy("repo_id", "name").agg(F.min("priority").alias("priority"))


def text_candidates(tracked_branches, remote_refs, git_commits, git_trees, git_blobs, blobs: DataFrame | None = None) -> DataFrame:
    """Text blobs at each tracked tip: (repo_id, branch, path, id, object_id, tip_id, priority).

    ``blobs`` is the tips' blob listing (``tip_blobs``) when already computed.
    """
    if blobs is None:
        blobs = tip_blobs(tracked_branches, remote_refs, git_commits, git_trees)
    flags = wanted_flags(git_blobs, blobs.select(F.col("object_id").alias("blob_id")))
    return (
        blobs.join(flags.where(~F.col("is_binary")).select(F.col("blob_id").alias("object_id")), "object_id")
        .join(branch_priority(tracked_branches), ["repo_id", "name"])
        .select(
            "repo_id",
            F.col("name").alias("branch"),
            "path",
            file_id("repo_id", "path").alias("id"),
            "object_id",
            "tip_id",
            "priority",
        )
    )


def pick_winners(candidates: DataFrame) -> DataFrame:
    """One candidate per (repo_id, id): greatest priority, then name last in byte order."""
    w = Window.partitionBy("repo_id", "id").orderBy(F.col("priority").desc(), F.col("branch").desc())
    return candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_text(rows: DataFrame, git_blobs: DataFrame) -> DataFrame:
    """``rows`` with the text of their ``object_id``.

    A blob with many rows is dealt over as many parts as its rows fill, so that
    a file found in thousands of places isn't written out by one task.
    """
    parts = rows.groupBy("object_id").agg(F.ceil(F.count(F.lit(1)) / ROWS_TO_A_TEXT).alias("_parts"))
    texts = blob_texts(git_blobs, rows.select(F.col("object_id").alias("blob_id"))).select(
        F.col("blob_id").alias("object_id"), "text"
    )
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1))
    own = F.pmod(F.xxhash64("repo_id", "path"), F.col("_parts"))
    return (
        rows.join(parts, "object_id")
        .withColumn("_part", own)
        .join(texts.join(parts, "object_id").withColumn("_part", every).drop("_parts"), ["object_id", "_part"])
        .drop("_part", "_parts")
    )


def file_documents(tracked_branches, remote_refs, git_commits, git_trees, git_blobs) -> DataFrame:
    """One document per (repo_id, branch, path) text blob at each tracked tip."""
    cands = text_candidates(tracked_branches, remote_refs, git_commits, git_trees, git_blobs)
    return with_text(cands, git_blobs).select(
        "repo_id",
        "branch",
        "path",
        "id",
        "text",
        F.lit(None).cast("string").alias("keywords"),
        F.col("tip_id").alias("changed_commit_id"),
        F.lit(None).cast("string").alias("changed_date"),
    )


def winning_candidates(tracked_branches, remote_refs, git_commits, git_trees, git_blobs) -> DataFrame:
    return pick_winners(text_candidates(tracked_branches, remote_refs, git_commits, git_trees, git_blobs))


def winning_file_documents(tracked_branches, remote_refs, git_commits, git_trees, git_blobs) -> DataFrame:
    """(repo_id, id, path, branch, text, changed_commit_id): the file document store."""
    wins = winning_candidates(tracked_branches, remote_refs, git_commits, git_trees, git_blobs)
    return with_text(wins, git_blobs).select(
        "repo_id", "id", "path", "branch", "text", F.col("tip_id").alias("changed_commit_id")
    )


def file_keywords(file_docs: DataFrame) -> DataFrame:
    return file_docs.select("repo_id", "id", keywords("text").alias("keywords"))


def commit_documents_with_files(git_commits: DataFrame, changes: DataFrame, git_blobs: DataFrame) -> DataFrame:
    """Commit documents with their changed files nested, sorted by type, path, text."""
    # Deleted files have no blob; joined as well, their nulls would all meet in one task.
    gone, held = changes.where("new_id is null"), changes.where("new_id is not null")
    texts = blob_texts(git_blobs, held.select(F.col("new_id").alias("blob_id")))
    files = (
        held.join(texts.select(F.col("blob_id").alias("new_id"), "text"), "new_id", "left")
        .unionByName(gone.withColumn("text", F.lit(None).cast("string")))
        .select("repo_id", F.col("commit_id").alias("id"), "status", "path", "text")
        .groupBy("repo_id", "id")
        .agg(
            # Repeats, as of merges, go where the list is made; to find them before would shuffle all texts once more.
            F.array_sort(
                F.collect_set(
                    F.struct(
                        F.col("status").alias("change_type"),
                        F.col("path").alias("path"),
                        F.col("text").alias("text"),
                        F.lit(None).cast("string").alias("keywords"),
                    )
                )
            ).alias("files")
        )
    )
    empty = F.array().cast("array<struct<change_type:string,path:string,text:string,keywords:string>>")
    return commit_documents(git_commits).join(files, ["repo_id", "id"], "left").withColumn(
        "files", F.coalesce("files", empty)
    )


def upsert_commit_docs(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace whole commit documents by (repo_id, id); stored keys not in the batch stay.

    A key repeated in the batch keeps one document; applying a batch twice
    gives the same rows.
    """
    key = ["repo_id", "id"]
    fresh = batch.dropDuplicates(key)
    return store.join(fresh.select(*key), key, "left_anti").unionByName(fresh.select(*store.columns))


def upsert_file_docs(store: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replace file documents by (repo_id, id) with the winning candidate of each id.

    ``candidates`` carry ``priority``; the winner is chosen as in ``pick_winners``.
    """
    key = ["repo_id", "id"]
    cols = ["repo_id", "id", "path", "branch", "text", "changed_commit_id"]
    wins = pick_winners(candidates).select(*cols)
    return store.select(*cols).join(wins.select(*key), key, "left_anti").unionByName(wins)
