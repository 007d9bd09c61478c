"""Indexing runs: discovery, a full or incremental index run, rebuilds and deletions.

A run reads the current state and documents from one folder and writes the
new ones to a fresh folder; nothing is updated in place.  Tables are written
in dependency order and ``tracked_branches`` goes last, so a folder whose
branch table exists holds documents at least as new as its checkpoints; a
run that dies earlier leaves an incomplete folder that the next run ignores
(it reads the last complete one), and a rerun over the same inputs writes the
same rows.

Layout of a store folder: the four state tables plus ``commit_docs`` and
``file_docs``, each ``<name>.parquet``, and the ``index`` folder with the grams of
both (see ``gitloom.sources.stored_index``).  ``history_places`` and ``history_links``
hold the layout of the commit graph, which the next run extends.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.checkpoints import cut, work_dir
from gitloom.functions import file_id
from gitloom.operators import catalog, graph, maintenance, postings, trees
from gitloom.operators import documents as docs
from gitloom.plans.catalog import (
    DEFAULT_DATA_DIR,
    DEFAULT_NOW,
    branch_diff,
    corrupted_repositories,
    deleted_repositories,
    now_present,
)
from gitloom.sources import stored_index
from gitloom.sources.tables import STATE_TABLES, Tables, read_table, schema, table_path, write_table

FILE_STORE_COLUMNS = ["repo_id", "id", "path", "branch", "text", "changed_commit_id"]
STORE_TABLES = ("commit_docs", "file_docs")
HISTORY_TABLES = ("history_places", "history_links")
KEY = ["repo_id", "id"]


@dataclass
class State:
    repositories: DataFrame
    tracked_branches: DataFrame
    commit_queue: DataFrame
    file_queue: DataFrame


def in_scope_branches(tracked_branches: DataFrame, repositories: DataFrame) -> DataFrame:
    """Tracked branches of registered repositories only."""
    ids = repositories.select(F.col("id").alias("repo_id")).distinct()
    return tracked_branches.join(ids, "repo_id", "left_semi")


def stored_lines(spark: SparkSession, git_commits: DataFrame, store_root: str | None) -> graph.Lines:
    """The layout of the history: that of the previous run's store, extended by the commits since."""
    if store_root is None:
        return graph.lay_out(git_commits)
    known = [read_table(spark, store_root, name, missing_ok=True) for name in HISTORY_TABLES]
    return graph.extend(graph.Lines(*known), git_commits)


def discover(
    t: Tables, now: datetime = DEFAULT_NOW, data_dir: str = DEFAULT_DATA_DIR, lines: graph.Lines | None = None
) -> State:
    """Register requests, reconcile sync states and queue every commit not yet seen.

    Returns the new state; the file queue is passed through unchanged.
    ``lines`` is the layout of the commits, if there is one already.
    """
    registered = catalog.register_repositories(t.repositories, t.repo_requests, now, data_dir)
    reconciled = catalog.reconcile_sync_state(registered, t.mirror_probes, now)
    repositories = catalog.apply_sync_state(registered, reconciled)
    branches = in_scope_branches(catalog.register_branches(t.tracked_branches, t.repo_requests), registered)
    heads = graph.branch_heads(branches, t.remote_refs)
    lines = lines or graph.lay_out(t.git_commits)
    found = graph.new_commits_from(lines, branches, heads)
    queue = catalog.enqueue_commits(t.commit_queue, found)
    return State(repositories, branches, queue, t.file_queue)


def write_state(state: State, out_root: str) -> State:
    """Write the state tables, ``tracked_branches`` last."""
    repositories = write_table(state.repositories, out_root, "repositories")
    commit_queue = write_table(state.commit_queue, out_root, "commit_queue")
    file_queue = write_table(state.file_queue, out_root, "file_queue")
    branches = write_table(state.tracked_branches, out_root, "tracked_branches")
    return State(repositories, branches, commit_queue, file_queue)


def discover_repositories(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    now: datetime = DEFAULT_NOW,
    data_dir: str = DEFAULT_DATA_DIR,
) -> DataFrame:
    """One discovery run written to ``out_root``; returns the new commit queue."""
    out_root = out_root or work_dir(spark, "discover")
    state = write_state(discover(Tables(spark, root), now, data_dir), out_root)
    return state.commit_queue


def read_store(spark: SparkSession, store_root: str | None, name: str) -> DataFrame | None:
    """A document table of the previous run, or None when there is no previous store."""
    if store_root is None:
        return None
    return spark.read.parquet(table_path(store_root, name))


def winning_files(branches: DataFrame, t: Tables, tips: DataFrame | None = None) -> DataFrame:
    """The winning text blob of each file id at the tracked tips, without its text."""
    return docs.pick_winners(
        docs.text_candidates(branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs, blobs=tips)
    )


def stored_form(wins: DataFrame, git_blobs: DataFrame) -> DataFrame:
    """Winning files as the file store holds them, with text."""
    return docs.with_text(wins, git_blobs).select(
        "repo_id", "id", "path", "branch", "text", F.col("tip_id").alias("changed_commit_id")
    )


def index_grams(
    t: Tables, files: DataFrame, commits: DataFrame, prior: stored_index.Index, out_root: str
) -> stored_index.Index:
    """Write the index of file documents (repo_id, id, path, object_id) and commit documents (repo_id, id).

    Only documents that ``prior`` lacks or holds in another version are split into
    grams.  A commit's version tells how many of its parents the history holds, since
    its list of changed files depends on them.
    """
    pairs = trees.commit_parent_pairs(t.git_commits)
    parents = pairs.groupBy("repo_id", F.col("commit_id").alias("id")).agg(F.count("*").cast("string").alias("version"))
    current = files.select(F.lit("file").alias("doc_type"), *KEY, F.col("object_id").alias("version")).unionByName(
        commits.join(parents, KEY, "left").select(
            F.lit("commit").alias("doc_type"), *KEY, F.coalesce("version", F.lit("0")).alias("version")
        )
    )

    def texts_of(changed: DataFrame) -> DataFrame:
        key = ["number"]
        touched = docs.with_text(files.join(changed.where("doc_type = 'file'").select(*KEY, *key), KEY), t.git_blobs)
        own = changed.where("doc_type = 'commit'").select(*KEY, *key)
        commit_key = ["repo_id", "commit_id"]
        asked = own.select("repo_id", F.col("id").alias("commit_id"))
        changes = cut(postings.changed_files(pairs.join(asked, commit_key, "left_semi"), t.git_trees).join(own, KEY))
        messages = graph.distinct_commits(t.git_commits).withColumnRenamed("commit_id", "id").join(own, KEY)
        return (
            postings.file_texts(touched, key)
            .unionByName(postings.message_texts(messages, key))
            .unionByName(postings.change_texts(changes, t.git_blobs, key))
        )

    return stored_index.update_index(prior, current, texts_of, out_root)


def without_paths(file_queue: DataFrame, gone: DataFrame) -> DataFrame:
    """The file queue without the rows of removed files, given by document id."""
    ids = gone.select("repo_id", F.col("id").alias("_id"))
    return file_queue.withColumn("_id", file_id("repo_id", "path")).join(ids, ["repo_id", "_id"], "left_anti").drop("_id")


def run_index(
    spark: SparkSession,
    t: Tables,
    out_root: str,
    store_root: str | None = None,
    now: datetime = DEFAULT_NOW,
    data_dir: str = DEFAULT_DATA_DIR,
    state: State | None = None,
    lines: graph.Lines | None = None,
) -> DataFrame:
    """One indexing run from the tables of ``t`` (and the documents under ``store_root``).

    Without a previous store every tip file is indexed, which is a rebuild;
    with one, only touched paths are rewritten.  Returns the file store written
    to ``out_root``.  Only commits that the previous run did not know are laid out.
    """
    lines = lines or stored_lines(spark, t.git_commits, store_root)
    lines = graph.Lines(*[write_table(df, out_root, n) for df, n in zip((lines.places, lines.links), HISTORY_TABLES, strict=True)])
    state = state or discover(t, now, data_dir, lines=lines)
    branches = cut(state.tracked_branches)
    heads = graph.branch_heads(branches, t.remote_refs)
    # Every blob at every tracked tip, listed once for documents and deletions.
    tips = cut(trees.tip_blobs(branches, t.remote_refs, t.git_commits, t.git_trees))

    # Commit documents for every queued commit that is not Indexed yet or has no document in the store.
    queue = cut(state.commit_queue)
    prior_commits = read_store(spark, store_root, "commit_docs")
    if prior_commits is None:
        prior_commits = spark.createDataFrame([], schema("commit_docs"))
    stored = prior_commits.select("repo_id", "id").withColumn("stored", F.lit(True))
    waiting = queue.join(stored, ["repo_id", "id"], "left").where("state != 'Indexed' or stored is null")
    batch = docs.commit_documents(t.git_commits).join(waiting.select("repo_id", "id"), ["repo_id", "id"], "left_semi")
    commit_docs = docs.upsert_commit_docs(prior_commits, batch)

    # File documents: every tip file on a rebuild, else the touched paths only.  A file also counts
    # as touched when another branch wins it now, because a branch was lost or priorities changed.
    diff = cut(branch_diff(branches, t.remote_refs, t.git_commits, t.git_trees))
    wins = cut(winning_files(branches, t, tips))
    prior_files = read_store(spark, store_root, "file_docs")
    if prior_files is None:
        prior_files = spark.createDataFrame([], ", ".join(f"{c} STRING" for c in FILE_STORE_COLUMNS))
        touched = wins
    else:
        stored = prior_files.select(*KEY, F.col("branch").alias("_branch"))
        changed = diff.select("repo_id", "path", F.lit(True).alias("_changed")).distinct()
        touched = (
            wins.join(stored, KEY, "left")
            .join(changed, ["repo_id", "path"], "left")
            .where("_changed or _branch is null or _branch <> branch")
            .select(*wins.columns)
        )
    fresh = stored_form(touched, t.git_blobs)
    key = KEY
    file_docs = prior_files.join(wins, key, "left_semi").join(touched, key, "left_anti").unionByName(fresh)

    # Deletions: vanished or binary files, and commits abandoned by force-pushes.
    removed = cut(
        maintenance.apply_deletions(
            branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs, queue, lines=lines, tips=tips
        )
    )
    gone_files = removed.where(F.col("doc_type") == "file").select("repo_id", "id")
    gone_commits = removed.where(F.col("doc_type") == "commit").select("repo_id", "id")
    file_docs = file_docs.join(gone_files, key, "left_anti")
    commit_docs = commit_docs.join(gone_commits, key, "left_anti")
    file_docs = write_table(file_docs, out_root, "file_docs")
    commit_docs = write_table(commit_docs, out_root, "commit_docs")

    # The index takes in what changed; other documents keep the postings they have.
    files = wins.join(file_docs, key, "left_semi")
    index_grams(t, files, commit_docs.select(*key), stored_index.read_index(spark, store_root), out_root)

    # Queues: written commits become Indexed, removed ones leave; touched files are indexed.
    queue = catalog.mark_commits_indexed(queue, commit_docs.select("repo_id", F.col("id").alias("commit_id")))
    queue = queue.join(gone_commits, key, "left_anti").withColumn(
        "state", F.when(F.col("state") == "Indexed", "Indexed").otherwise("NotIndexed")
    )
    changes = now_present(diff)
    file_queue = catalog.upsert_file_queue(state.file_queue, changes)
    file_queue = without_paths(file_queue, gone_files.join(file_docs.select(*key), key, "left_anti"))
    # A file whose document is in the store is indexed, whichever run queued it.
    written = file_queue.join(file_docs.select("repo_id", "path"), ["repo_id", "path"], "left_semi")
    done = changes.unionByName(written.select("repo_id", "branch", "path", "changed_commit_id"))
    file_queue = catalog.mark_files_indexed(file_queue, done)

    # Checkpoints move to the tips last, once everything above is written.
    indexed = heads.select(F.col("repo_id").alias("id")).distinct().withColumn("_indexed", F.lit(now).cast("timestamp"))
    repositories = (
        state.repositories.join(indexed, "id", "left")
        .withColumn("indexed_datetime", F.coalesce("_indexed", "indexed_datetime"))
        .select(*state.repositories.columns)
    )
    tips = heads.select("repo_id", "name", F.col("tip_id").alias("commit_id"))
    advanced = catalog.advance_checkpoints(branches, tips)
    write_state(State(repositories, advanced, queue, file_queue), out_root)
    return file_docs


def index_repositories(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    store_root: str | None = None,
    now: datetime = DEFAULT_NOW,
    data_dir: str = DEFAULT_DATA_DIR,
) -> DataFrame:
    """A full indexing run; returns the file document store it wrote."""
    out_root = out_root or work_dir(spark, "index")
    store = run_index(spark, Tables(spark, root), out_root, store_root, now, data_dir)
    return store.select("repo_id", "id", "path", "text", "changed_commit_id")


def incremental_file_index(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rewrite the documents of the paths touched since each checkpoint and mark their queue rows indexed.

    Returns the documents written to ``out_root``.
    """
    out_root = out_root or work_dir(spark, "incremental")
    t = Tables(spark, root)
    changed = cut(now_present(branch_diff(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees)))
    touched = winning_files(t.tracked_branches, t).join(changed, ["repo_id", "path"], "left_semi")
    written = write_table(stored_form(touched, t.git_blobs), out_root, "file_docs")
    queue = catalog.upsert_file_queue(t.file_queue, changed)
    write_table(catalog.mark_files_indexed(queue, changed), out_root, "file_queue")
    return written


def apply_deletions(
    spark: SparkSession, root: str, out_root: str | None = None, store_root: str | None = None
) -> DataFrame:
    """Remove what deletions and force-pushes left behind; returns the ids of the removed documents.

    ``out_root`` gets both queues without the removed files and commits and, if
    ``store_root`` names a document store, its documents and index
    without them.
    """
    out_root = out_root or work_dir(spark, "deletions")
    t = Tables(spark, root)
    removed = write_table(
        maintenance.apply_deletions(
            t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs, t.commit_queue
        ),
        out_root,
        "removed",
    )
    key = ["repo_id", "id"]
    files, commits = removed.where("doc_type = 'file'").select(*key), removed.where("doc_type = 'commit'").select(*key)
    if store_root is not None:
        store = {name: read_store(spark, store_root, name) for name in STORE_TABLES}
        index = stored_index.read_index(spark, store_root)
        write_table(store["file_docs"].join(files, key, "left_anti"), out_root, "file_docs")
        write_table(store["commit_docs"].join(commits, key, "left_anti"), out_root, "commit_docs")
        stored_index.write_index(stored_index.without_documents(index, removed, ["doc_type", *key]), out_root)
    write_table(without_paths(t.file_queue, files), out_root, "file_queue")
    write_table(t.commit_queue.join(commits, key, "left_anti"), out_root, "commit_queue")
    return removed


def without_repositories(spark: SparkSession, store_root: str, ids: DataFrame) -> dict[str, DataFrame]:
    """The document tables of a store without the rows of some repositories."""
    return {name: read_store(spark, store_root, name).join(ids, "repo_id", "left_anti") for name in STORE_TABLES}


def drop_repositories(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    store_root: str | None = None,
    repo_ids: DataFrame | None = None,
) -> DataFrame:
    """Drop repositories, by default those marked Deleted, from every table.

    ``out_root`` gets the state tables and, if ``store_root`` names a document
    store, its documents and index without those repositories.  Returns
    the keys of the surviving state rows, tagged by table.
    """
    out_root = out_root or work_dir(spark, "drop")
    t = Tables(spark, root)
    ids = (deleted_repositories(t.repositories) if repo_ids is None else repo_ids).select("repo_id").distinct()
    if store_root is not None:
        for name, df in without_repositories(spark, store_root, ids).items():
            write_table(df, out_root, name)
        index = stored_index.read_index(spark, store_root)
        stored_index.write_index(stored_index.without_documents(index, ids, ["repo_id"]), out_root)
    kept = catalog.drop_repositories({name: getattr(t, name) for name in STATE_TABLES}, ids)
    state = write_state(State(**kept), out_root)
    return catalog.tagged_keys({name: getattr(state, name) for name in STATE_TABLES})


def recover_queues(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Restore lost work queues from the branch checkpoints, so that nothing indexed is indexed again.

    What a checkpoint reaches counts as indexed, and so do the files at it; what
    only a remote tip reaches waits.  Writes both queues to ``out_root`` and
    returns the commit queue.
    """
    out_root = out_root or work_dir(spark, "recovered-queues")
    t = Tables(spark, root)
    lines = graph.lay_out(t.git_commits)
    stored = graph.stored_checkpoints(t.tracked_branches)
    done = graph.ancestors(lines, stored.withColumnRenamed("checkpoint_id", "commit_id"))
    waiting = graph.minus(graph.tip_ancestors(lines, graph.branch_heads(t.tracked_branches, t.remote_refs)), done)
    commits = graph.commits_of(lines, done).withColumn("state", F.lit("Indexed")).unionByName(
        graph.commits_of(lines, waiting).withColumn("state", F.lit("NotIndexed"))
    )
    roots = stored.join(
        trees.commit_trees(t.git_commits).select(
            "repo_id", F.col("commit_id").alias("checkpoint_id"), F.col("tree_id").alias("root_tree_id")
        ),
        ["repo_id", "checkpoint_id"],
    )
    files = roots.join(trees.blobs_under(roots, trees.tree_entries(t.git_trees)), ["repo_id", "root_tree_id"]).select(
        "repo_id",
        F.col("name").alias("branch"),
        "path",
        F.col("checkpoint_id").alias("changed_commit_id"),
        F.col("checkpoint_id").alias("indexed_commit_id"),
    )
    write_table(files, out_root, "file_queue")
    return write_table(commits.select("repo_id", F.col("commit_id").alias("id"), "state"), out_root, "commit_queue")


class _Only:
    """The tables of ``t`` with the state tables limited to some repositories."""

    def __init__(self, t: Tables, state: State):
        self._t = t
        self._state = state

    def __getattr__(self, name: str) -> DataFrame:
        if name in STATE_TABLES:
            return getattr(self._state, name)
        return getattr(self._t, name)


def rebuild_state(t: Tables, ids: DataFrame) -> State:
    """State of the chosen repositories as if new: stored and requested branches without checkpoints, queues empty."""
    branches = catalog.register_branches(t.tracked_branches, t.repo_requests).join(ids, "repo_id", "left_semi")
    return State(
        t.repositories.join(ids.withColumnRenamed("repo_id", "id"), "id", "left_semi"),
        branches.withColumn("indexed_commit_id", F.lit(None).cast("string")),
        t.spark.createDataFrame([], schema("commit_queue")),
        t.spark.createDataFrame([], schema("file_queue")),
    )


def rebuild_repositories(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    store_root: str | None = None,
    repo_ids: DataFrame | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Drop repositories, by default those stored as Corrupted, and index them again from nothing.

    ``out_root`` gets whole tables: the rebuilt repositories beside the others'
    state and, if ``store_root`` names a document store, the others' documents
    and index.  Returns the rebuilt file documents.
    """
    out_root = out_root or work_dir(spark, "rebuild")
    t = Tables(spark, root)
    ids = cut((corrupted_repositories(t.repositories) if repo_ids is None else repo_ids).select("repo_id").distinct())
    state = rebuild_state(t, ids)
    chosen = t.git_commits.join(ids, "repo_id", "left_semi")
    lines = graph.lay_out(chosen)
    found = graph.reachable(lines, graph.branch_heads(state.tracked_branches, t.remote_refs))
    state.commit_queue = catalog.enqueue_commits(state.commit_queue, found)
    rebuilt_root = work_dir(spark, "rebuilt")
    rebuilt = run_index(spark, _Only(t, state), rebuilt_root, None, now, state=state, lines=lines)
    documents = {name: read_store(spark, rebuilt_root, name) for name in STORE_TABLES}
    index = stored_index.read_index(spark, rebuilt_root)
    if store_root is not None:
        others = without_repositories(spark, store_root, ids)
        documents = {name: others[name].unionByName(documents[name]) for name in STORE_TABLES}
        kept_index = stored_index.without_documents(stored_index.read_index(spark, store_root), ids, ["repo_id"])
        index = stored_index.joined(kept_index, index)
    for name, df in documents.items():
        write_table(df, out_root, name)
    stored_index.write_index(index, out_root)
    kept = catalog.drop_repositories({name: getattr(t, name) for name in STATE_TABLES}, ids)
    fresh = latest_state(spark, rebuilt_root)
    write_state(State(**{name: kept[name].unionByName(getattr(fresh, name)) for name in STATE_TABLES}), out_root)
    return rebuilt.select("repo_id", "id", "path", "text", "changed_commit_id")


def latest_state(spark: SparkSession, root: str) -> State:
    """Read the state tables of a store folder (absent ones as empty)."""
    return State(*[read_table(spark, root, name, missing_ok=True) for name in STATE_TABLES])
