"""History jobs: the commit graph, trees at tips, diffs, per-commit changes and object checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.checkpoints import cut, work_dir
from gitloom.operators import churn, graph, lines, maintenance, renames, trees
from gitloom.operators.documents import winning_candidates
from gitloom.operators import history as hist
from gitloom.sources.tables import Tables, write_table

# Path fragments asked of the history when no others are given.
DEFAULT_PATH_QUERIES = ("docs/", ".rs", "café", "config")
# Text asked of the history when no other is given.
DEFAULT_TEXT_QUERIES = ("naïve café", "is_empty", "MAX_SYNC")
DEFAULT_CHANGE_TYPE = "Deleted"
# Branches without a commit since then are stale.
DEFAULT_BEFORE = datetime(2018, 1, 1)


def parent_edges(spark: SparkSession, root: str) -> DataFrame:
    """Child, parent position and parent of every parent link."""
    return graph.parent_edges(Tables(spark, root).git_commits)


def reachable_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commits reachable from the tracked remote tips, once per repository."""
    t = Tables(spark, root)
    heads = graph.branch_heads(t.tracked_branches, t.remote_refs)
    return graph.reachable(graph.lay_out(t.git_commits), heads)


def reachable_commits_per_branch(spark: SparkSession, root: str) -> DataFrame:
    """Commits reachable from each tracked remote tip, once per branch."""
    t = Tables(spark, root)
    heads = graph.branch_heads(t.tracked_branches, t.remote_refs)
    return graph.reachable(graph.lay_out(t.git_commits), heads, per_branch=True)


def merge_bases(spark: SparkSession, root: str) -> DataFrame:
    """Best common ancestors of each tracked branch's tip and checkpoint."""
    t = Tables(spark, root)
    return graph.merge_bases(t.tracked_branches, t.remote_refs, t.git_commits)


def new_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commits to index: reachable from a tip and from no merge base."""
    t = Tables(spark, root)
    return graph.new_commits(t.tracked_branches, t.remote_refs, t.git_commits)


def branch_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How many commits each tracked branch is ahead of and behind its repository's main branch."""
    t = Tables(spark, root)
    return graph.branch_divergence(t.tracked_branches, t.remote_refs, t.git_commits)


def repository_families(spark: SparkSession, root: str) -> DataFrame:
    """Forks grouped by the commits that they share, with how much history each has of its own."""
    return graph.repository_families(Tables(spark, root).git_commits)


def abandoned_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commits reachable from old checkpoints or the queue but from no current tip."""
    t = Tables(spark, root)
    return graph.abandoned_commits(t.tracked_branches, t.remote_refs, t.git_commits, t.commit_queue)


def tip_roots(tracked_branches: DataFrame, remote_refs: DataFrame, git_commits: DataFrame) -> DataFrame:
    """(repo_id, root_tree_id) of every distinct tracked remote tip."""
    heads = graph.branch_heads(tracked_branches, remote_refs)
    return (
        heads.select("repo_id", "tip_id")
        .distinct()
        .join(trees.commit_trees(git_commits).withColumnRenamed("commit_id", "tip_id"), ["repo_id", "tip_id"])
        .select("repo_id", F.col("tree_id").alias("root_tree_id"))
        .distinct()
    )


def flatten_trees(spark: SparkSession, root: str) -> DataFrame:
    """Every entry under each tracked tip's root tree, with its raw byte path."""
    t = Tables(spark, root)
    roots = tip_roots(t.tracked_branches, t.remote_refs, t.git_commits)
    return trees.flatten(roots, trees.tree_entries(t.git_trees, raw=True), raw=True)


def valid_tree_entries(spark: SparkSession, root: str) -> DataFrame:
    """Tree entries reachable from commits through UTF-8 names, names as text."""
    t = Tables(spark, root)
    return maintenance.valid_tree_entries(t.git_commits, t.git_trees)


def branch_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every blob at the tip of each tracked branch that has never been indexed."""
    t = Tables(spark, root)
    fresh = (
        t.tracked_branches.groupBy("repo_id", "name")
        .agg(F.count("indexed_commit_id").alias("_seen"))
        .where(F.col("_seen") == 0)
        .select("repo_id", "name")
    )
    blobs = trees.tip_blobs(fresh.join(t.tracked_branches, ["repo_id", "name"]), t.remote_refs, t.git_commits, t.git_trees)
    return blobs.select("repo_id", "name", "path", "object_id", "mode", "tip_id")


def diff_checkpoint_to_tip(spark: SparkSession, root: str) -> DataFrame:
    """Added, deleted and modified blob paths of each tracked branch since its checkpoint."""
    t = Tables(spark, root)
    return trees.diff_checkpoint_to_tip(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees)


def changed_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Content of every added or modified path in the checkpoint-to-tip diffs."""
    t = Tables(spark, root)
    diffs = trees.diff_checkpoint_to_tip(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees)
    wanted = diffs.where(F.col("status").isin("Added", "Modified"))
    blobs = t.git_blobs.join(wanted.select(F.col("new_id").alias("blob_id")).distinct(), "blob_id", "left_semi").dropDuplicates(["blob_id"])
    return wanted.join(blobs.withColumnRenamed("blob_id", "new_id"), "new_id").select(
        "repo_id", "name", "path", "status", F.col("new_id").alias("blob_id"), "content"
    )


def commit_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each commit's blob changes against each parent; a root against the empty tree."""
    t = Tables(spark, root)
    return trees.commit_changes(t.git_commits, t.git_trees)


def co_changed_files(spark: SparkSession, root: str, at_least: int = 2) -> DataFrame:
    """Pairs of files that keep changing in the same commits."""
    t = Tables(spark, root)
    return churn.co_changed_files(trees.commit_changes(t.git_commits, t.git_trees), t.git_commits, at_least)


def commit_line_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each commit added to and deleted from each file."""
    t = Tables(spark, root)
    return churn.commit_line_stats(trees.commit_changes(t.git_commits, t.git_trees), t.git_blobs)


def last_change_per_path(spark: SparkSession, root: str) -> DataFrame:
    """Newest commit that brought in each tip version of each tracked branch's files."""
    t = Tables(spark, root)
    return hist.last_change_per_path(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees)


def blame_lines(spark: SparkSession, root: str) -> DataFrame:
    """Commit and author that last brought in each distinct line of each indexed file."""
    t = Tables(spark, root)
    files = cut(winning_candidates(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs))
    changes = hist.changes_with_parents(t.git_commits, t.git_trees, shallow_roots=True)
    heads = graph.branch_heads(t.tracked_branches, t.remote_refs)
    return lines.blame_lines(files.select("repo_id", "id", "path", "branch", "object_id"), changes, t.git_commits, t.git_blobs, heads)


def trace_renames(spark: SparkSession, root: str) -> DataFrame:
    """Every rename in the past of each indexed file, moves with edits included."""
    t = Tables(spark, root)
    files = cut(winning_candidates(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs))
    changes = cut(trees.commit_changes(t.git_commits, t.git_trees))
    renamed = renames.commit_renames(changes, t.git_commits, t.git_blobs)
    return renames.trace_renames(files.select("repo_id", "id", "path", "tip_id"), changes, renamed, t.git_commits)


def path_history(spark: SparkSession, root: str, triples: DataFrame | None = None) -> DataFrame:
    """Commits of a branch that changed a path, newest first.

    Without ``triples`` (repo_id, branch, path), every queued file is asked.
    """
    t = Tables(spark, root)
    if triples is None:
        triples = t.file_queue.select("repo_id", "branch", "path").distinct()
    return hist.path_history(triples, t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees)


def find_commits_by_path(spark: SparkSession, root: str, queries: Sequence[str] = DEFAULT_PATH_QUERIES) -> DataFrame:
    """Commits that changed a path containing a query string."""
    t = Tables(spark, root)
    return hist.find_commits_by_path(trees.commit_changes(t.git_commits, t.git_trees), queries)


def commits_by_change_type(spark: SparkSession, root: str, change_type: str = DEFAULT_CHANGE_TYPE) -> DataFrame:
    """Commits with at least one change of a type, and how many paths."""
    t = Tables(spark, root)
    return hist.commits_by_change_type(trees.commit_changes(t.git_commits, t.git_trees), change_type)


def find_string_in_history(spark: SparkSession, root: str, queries: Sequence[str] = DEFAULT_TEXT_QUERIES) -> DataFrame:
    """Commits whose changes brought in text containing a query."""
    t = Tables(spark, root)
    return hist.find_string_in_history(hist.changes_with_parents(t.git_commits, t.git_trees), t.git_blobs, queries)


def requested_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of the blobs under the tracked tips, each once."""
    t = Tables(spark, root)
    return maintenance.requested_blobs(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs)


def validate_git_objects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write clean, deduplicated object tables and the quarantine; returns the quarantined problems."""
    out_dir = out_dir or work_dir(spark, "valid-objects")
    t = Tables(spark, root)
    quarantine, clean = maintenance.validate_git_objects(
        {"git_commits": t.git_commits, "git_trees": t.git_trees, "git_blobs": t.git_blobs}
    )
    for name, df in clean.items():
        write_table(df, out_dir, name)
    return write_table(quarantine, out_dir, "quarantine")


def branch_activity(spark: SparkSession, root: str) -> DataFrame:
    """Commits per UTC month reachable from each tracked remote tip: (repo_id, name, month, commits).

    An overview of how active each indexed branch has been; the per-branch
    walk is the same as for ``reachable_commits_per_branch``.
    """
    t = Tables(spark, root)
    heads = graph.branch_heads(t.tracked_branches, t.remote_refs)
    reach = graph.reachable(graph.lay_out(t.git_commits), heads, per_branch=True)
    times = graph.distinct_commits(t.git_commits).select("repo_id", "commit_id", "epoch_seconds")
    # Days since the epoch make the month independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.col("epoch_seconds") / F.lit(86400)).cast("int"))
    month = F.date_format(day, "yyyy-MM")
    return (
        reach.join(times, ["repo_id", "commit_id"])
        .groupBy("repo_id", "name", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("commits"))
    )


def stale_branches(spark: SparkSession, root: str, before: datetime = DEFAULT_BEFORE) -> DataFrame:
    """Tracked branches on which nothing has happened since an instant, for cleanup."""
    t = Tables(spark, root)
    return hist.stale_branches(t.tracked_branches, t.remote_refs, t.git_commits, before)


def author_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Who wrote how many commits in each repository."""
    return hist.author_statistics(Tables(spark, root).git_commits)
