"""Catalogue and work-queue jobs: registration, sync state, branch tips, queues, reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.checkpoints import work_dir
from gitloom.operators import catalog, graph, trees
from gitloom.sources.tables import STATE_TABLES, Tables, write_table

# Where mirrors live when a request names no folder.
DEFAULT_DATA_DIR = "/srv/indexer"
# The run's clock, fixed so that a rerun writes identical rows.
DEFAULT_NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def repository_ids(spark: SparkSession, root: str, data_dir: str = DEFAULT_DATA_DIR) -> DataFrame:
    """Id and mirror path of every requested URI, taken exactly as given."""
    return catalog.identify_repositories(Tables(spark, root).repo_requests, data_dir)


def register_repositories(
    spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, data_dir: str = DEFAULT_DATA_DIR
) -> DataFrame:
    """The repositories table with each unseen request URI added as NotCloned."""
    t = Tables(spark, root)
    return catalog.register_repositories(t.repositories, t.repo_requests, now, data_dir)


def register_branches(spark: SparkSession, root: str) -> DataFrame:
    """The tracked-branch table with each requested, untracked branch added."""
    t = Tables(spark, root)
    return catalog.register_branches(t.tracked_branches, t.repo_requests)


def lookup_repositories(spark: SparkSession, root: str) -> DataFrame:
    """Each request with the stored repository rows of exactly its URI."""
    t = Tables(spark, root)
    return catalog.lookup_repositories(t.repo_requests, t.repositories)


def lookup_branches(spark: SparkSession, root: str) -> DataFrame:
    """Tracked rows, with their checkpoints, of the branches that requests name."""
    t = Tables(spark, root)
    return catalog.lookup_branches(t.repo_requests, t.tracked_branches)


def reconcile_sync_state(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Sync state of every repository from its latest mirror probe."""
    t = Tables(spark, root)
    return catalog.reconcile_sync_state(t.repositories, t.mirror_probes, now)


def refresh_branch_tips(spark: SparkSession, root: str) -> DataFrame:
    """Old (mirror) and new (remote) tip of every tracked branch."""
    t = Tables(spark, root)
    return catalog.refresh_branch_tips(t.tracked_branches, t.git_refs, t.remote_refs)


def tracked_branch_tips(spark: SparkSession, root: str) -> DataFrame:
    """Mirror tip of every tracked branch, missing ones flagged."""
    t = Tables(spark, root)
    return catalog.tracked_branch_tips(t.tracked_branches, t.git_refs).select("repo_id", "name", "commit_id", "missing")


def head_commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit HEAD names in each mirror that lists one."""
    return catalog.head_commits(Tables(spark, root).git_refs)


def advance_checkpoints(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the tracked branches with each checkpoint moved to the branch's remote tip.

    A checkpoint says that everything up to it is indexed, so call this after
    the documents and queues are written.
    """
    t = Tables(spark, root)
    moved = catalog.advance_checkpoints(t.tracked_branches, catalog.remote_tips(t.remote_refs))
    return write_table(moved, out_root or work_dir(spark, "checkpoints"), "tracked_branches")


def repair_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Tracked branches with checkpoints that left the history set to null."""
    t = Tables(spark, root)
    return catalog.repair_checkpoints(t.tracked_branches, t.git_commits)


def enqueue_commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit queue with every commit reachable from a tracked remote tip added."""
    t = Tables(spark, root)
    heads = graph.branch_heads(t.tracked_branches, t.remote_refs)
    found = graph.reachable(graph.lay_out(t.git_commits), heads)
    return catalog.enqueue_commits(t.commit_queue, found)


def pending_commits(spark: SparkSession, root: str) -> DataFrame:
    """Queued commits still waiting to be indexed."""
    return catalog.pending_commits(Tables(spark, root).commit_queue)


def mark_commits_indexed(spark: SparkSession, root: str) -> DataFrame:
    """The commit queue after marking every commit with a document as Indexed."""
    t = Tables(spark, root)
    return catalog.mark_commits_indexed(t.commit_queue, graph.commit_nodes(t.git_commits))


def corrupted_repositories(repositories: DataFrame) -> DataFrame:
    """(repo_id) of repositories stored with sync_state exactly Corrupted."""
    return repositories.where(F.col("sync_state") == "Corrupted").select(F.col("id").alias("repo_id")).distinct()


def deleted_repositories(repositories: DataFrame) -> DataFrame:
    """(repo_id) of repositories stored with sync_state exactly Deleted."""
    return repositories.where(F.col("sync_state") == "Deleted").select(F.col("id").alias("repo_id")).distinct()


def clear_commit_queue(spark: SparkSession, root: str) -> DataFrame:
    """The commit queue without the rows of corrupted repositories."""
    t = Tables(spark, root)
    return catalog.clear_commit_queue(t.commit_queue, corrupted_repositories(t.repositories))


def branch_diff(tracked_branches: DataFrame, remote_refs: DataFrame, git_commits: DataFrame, git_trees: DataFrame) -> DataFrame:
    """(repo_id, branch, path, status, changed_commit_id): blob paths that differ between each checkpoint and tip."""
    roots = trees.branch_roots(tracked_branches, remote_refs, git_commits)
    pairs = roots.select("repo_id", "name", "tip_id", F.col("old_tree").alias("old_root"), F.col("tip_tree").alias("new_root"))
    diffs = trees.diff_tree_pairs(pairs, trees.tree_entries(git_trees))
    return pairs.join(diffs, ["repo_id", "old_root", "new_root"]).select(
        "repo_id", F.col("name").alias("branch"), "path", "status", F.col("tip_id").alias("changed_commit_id")
    )


def now_present(diff: DataFrame) -> DataFrame:
    """(repo_id, branch, path, changed_commit_id) of the added and modified paths of a ``branch_diff``."""
    return diff.where(F.col("status").isin("Added", "Modified")).drop("status")


def upsert_file_queue(spark: SparkSession, root: str) -> DataFrame:
    """The file queue with every changed path per tracked branch reset for indexing."""
    t = Tables(spark, root)
    changes = now_present(branch_diff(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees))
    return catalog.upsert_file_queue(t.file_queue, changes)


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Queued files whose last change is not indexed yet."""
    return catalog.pending_files(Tables(spark, root).file_queue)


def mark_files_indexed(spark: SparkSession, root: str) -> DataFrame:
    """The file queue after recording every pending file as indexed at its changed commit."""
    fq = Tables(spark, root).file_queue
    return catalog.mark_files_indexed(fq, catalog.pending_files(fq))


def file_ids(spark: SparkSession, root: str) -> DataFrame:
    """The file document id of every queued (repository, path)."""
    return catalog.file_ids(Tables(spark, root).file_queue)


def index_progress(spark: SparkSession, root: str) -> DataFrame:
    """Done, pending and percent done per repository and stage."""
    t = Tables(spark, root)
    return catalog.index_progress(t.commit_queue, t.file_queue)


def check_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the state tables with an unknown enum value or a repeated key."""
    t = Tables(spark, root)
    return catalog.check_catalog({name: getattr(t, name) for name in STATE_TABLES})
