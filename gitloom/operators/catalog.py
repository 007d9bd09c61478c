"""Catalogue and work queues: repositories, tracked branches, commit and file queues.

Parquet has no UPDATE or MERGE, so every operator returns the whole new table
as a DataFrame (anti joins, outer joins and ``when``), and the plans write it
to a fresh folder.  Keys are compared exactly: case, white space and Unicode
form all matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gitloom.functions import file_id, mirror_path, repo_id

SYNC_STATES = ("NotCloned", "Cloned", "Corrupted")
COMMIT_STATES = ("Indexed", "NotIndexed")
DEFAULT_BRANCH = "master"

KEYS = {
    "repositories": ("id",),
    "tracked_branches": ("repo_id", "name"),
    "commit_queue": ("repo_id", "id"),
    "file_queue": ("repo_id", "branch", "path"),
}


def _ts(value: datetime):
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- repositories


def identify_repositories(repo_requests: DataFrame, data_dir: str) -> DataFrame:
    """(uri, id, path) per distinct request URI, taken exactly as given.

    The path is the first non-null request path by request_id, else
    ``<data_dir>/repos/<id>``.
    """
    first_path = F.min_by("path", F.when(F.col("path").isNotNull(), F.col("request_id")))
    return (
        repo_requests.groupBy("uri")
        .agg(first_path.alias("given_path"))
        .select("uri", repo_id("uri").alias("id"), "given_path")
        .select("uri", "id", mirror_path("given_path", "id", data_dir).alias("path"))
    )


def register_repositories(repositories: DataFrame, repo_requests: DataFrame, now: datetime, data_dir: str) -> DataFrame:
    """Stored rows unchanged, plus each unseen request URI as NotCloned, added ``now``."""
    fresh = identify_repositories(repo_requests, data_dir).join(
        repositories.select("id"), "id", "left_anti"
    )
    new_rows = fresh.select(
        "id",
        "uri",
        "path",
        F.lit("NotCloned").alias("sync_state"),
        _ts(now).alias("added_datetime"),
        F.lit(None).cast("timestamp").alias("fetched_datetime"),
        F.lit(None).cast("timestamp").alias("indexed_datetime"),
    )
    return repositories.unionByName(new_rows)


def lookup_repositories(repo_requests: DataFrame, repositories: DataFrame) -> DataFrame:
    """Each request with the stored rows whose URI matches it exactly."""
    return repo_requests.select("request_id", "uri").join(
        repositories.select("uri", "id", "path", "sync_state"), "uri"
    ).select("request_id", "id", "path", "sync_state")


def latest_probe(mirror_probes: DataFrame) -> DataFrame:
    """(repo_id, present, readable): the observation with the latest probed_at."""
    obs = F.max_by(F.struct("present", "readable"), "probed_at")
    return mirror_probes.groupBy("repo_id").agg(obs.alias("o")).select(
        "repo_id", F.col("o.present").alias("present"), F.col("o.readable").alias("readable")
    )


def reconcile_sync_state(repositories: DataFrame, mirror_probes: DataFrame, now: datetime) -> DataFrame:
    """(id, sync_state, fetched_datetime) per distinct repository id.

    A stored ``Corrupted`` stays; a present but unreadable mirror becomes
    ``Corrupted``; otherwise ``Cloned`` when present and ``NotCloned`` when
    absent or never probed.
    """
    stored = repositories.groupBy("id").agg(
        F.max(F.col("sync_state") == "Corrupted").alias("was_corrupted"),
        F.max("fetched_datetime").alias("fetched_datetime"),
    )
    probes = latest_probe(mirror_probes).withColumnRenamed("repo_id", "id")
    present = F.coalesce(F.col("present"), F.lit(False))
    unreadable = present & F.coalesce(F.col("readable") == F.lit(False), F.lit(False))
    state = (
        F.when(F.col("was_corrupted") | unreadable, F.lit("Corrupted"))
        .when(present, F.lit("Cloned"))
        .otherwise(F.lit("NotCloned"))
    )
    return (
        stored.join(probes, "id", "left")
        .withColumn("sync_state", state)
        .select(
            "id",
            "sync_state",
            F.when(F.col("sync_state") == "Cloned", _ts(now)).otherwise(F.col("fetched_datetime")).alias("fetched_datetime"),
        )
    )


def apply_sync_state(repositories: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Write reconciled states back into full repository rows, one row per id."""
    w = Window.partitionBy("id").orderBy(F.col("added_datetime").asc_nulls_last(), F.col("uri"))
    first = repositories.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return first.drop("sync_state", "fetched_datetime").join(reconciled, "id").select(
        "id", "uri", "path", "sync_state", "added_datetime", "fetched_datetime", "indexed_datetime"
    )


# ---------------------------------------------------------------- branches


def requested_branches(repo_requests: DataFrame) -> DataFrame:
    """(repo_id, name, request_id, pos): requested names, ``master`` for a null or empty list."""
    names = F.when(F.coalesce(F.size("branches"), F.lit(0)) > 0, F.col("branches")).otherwise(
        F.array(F.lit(DEFAULT_BRANCH))
    )
    return repo_requests.select(
        repo_id("uri").alias("repo_id"), "request_id", F.posexplode(names).alias("pos", "name")
    ).where(F.col("name").isNotNull())


def register_branches(tracked_branches: DataFrame, repo_requests: DataFrame) -> DataFrame:
    """Stored rows unchanged, plus each requested branch not yet tracked, checkpoint null.

    New branches take priorities after the repository's highest stored one (or
    from 0), in order of first request and list position.
    """
    first = (
        requested_branches(repo_requests)
        .groupBy("repo_id", "name")
        .agg(F.min(F.struct("request_id", "pos")).alias("first"))
        .join(tracked_branches.select("repo_id", "name"), ["repo_id", "name"], "left_anti")
    )
    top = tracked_branches.groupBy("repo_id").agg(F.max("priority").alias("top"))
    w = Window.partitionBy("repo_id").orderBy("first")
    new_rows = (
        first.join(top, "repo_id", "left")
        .withColumn("_rank", F.row_number().over(w))
        .select(
            "repo_id",
            "name",
            F.lit(None).cast("string").alias("indexed_commit_id"),
            (F.coalesce(F.col("top") + 1, F.lit(0)) + F.col("_rank") - 1).cast("int").alias("priority"),
        )
    )
    return tracked_branches.unionByName(new_rows)


def lookup_branches(repo_requests: DataFrame, tracked_branches: DataFrame) -> DataFrame:
    """The stored rows of every requested branch; names are compared exactly."""
    asked = requested_branches(repo_requests).select("repo_id", "name").distinct()
    return tracked_branches.join(asked, ["repo_id", "name"], "left_semi").select(
        "repo_id", "name", "indexed_commit_id", "priority"
    )


def tracked_branch_tips(tracked_branches: DataFrame, git_refs: DataFrame) -> DataFrame:
    """Local tip of each tracked branch; a branch missing from the mirror is reported."""
    refs = git_refs.select("repo_id", F.col("branch").alias("name"), "commit_id").dropDuplicates(["repo_id", "name"])
    return (
        tracked_branches.select("repo_id", "name")
        .distinct()
        .join(refs, ["repo_id", "name"], "left")
        .withColumn("missing", F.col("commit_id").isNull())
    )


def head_commits(git_refs: DataFrame) -> DataFrame:
    return git_refs.where(F.col("branch") == "HEAD").select("repo_id", "commit_id").dropDuplicates(["repo_id"])


def refresh_branch_tips(tracked_branches: DataFrame, git_refs: DataFrame, remote_refs: DataFrame) -> DataFrame:
    """Old (local) and new (remote) tip of each tracked branch, fast-forward or not."""
    local = git_refs.select("repo_id", F.col("branch").alias("name"), F.col("commit_id").alias("old_tip")).dropDuplicates(["repo_id", "name"])
    remote = remote_refs.select("repo_id", F.col("branch").alias("name"), F.col("commit_id").alias("new_tip")).dropDuplicates(["repo_id", "name"])
    return (
        tracked_branches.select("repo_id", "name")
        .distinct()
        .join(remote, ["repo_id", "name"], "left")
        .join(local, ["repo_id", "name"], "left")
        .select(
            "repo_id",
            "name",
            "old_tip",
            "new_tip",
            (F.col("old_tip").isNull() | ~F.col("old_tip").eqNullSafe(F.col("new_tip"))).alias("moved"),
            F.col("new_tip").isNull().alias("error"),
        )
    )


def advance_checkpoints(tracked_branches: DataFrame, tips: DataFrame) -> DataFrame:
    """One row per branch key; the checkpoint moves to ``tips`` (repo_id, name, commit_id).

    Without a tip the stored checkpoint of the lowest-priority row stays.
    """
    stored = tracked_branches.groupBy("repo_id", "name").agg(
        F.min_by("indexed_commit_id", "priority").alias("stored"), F.min("priority").alias("priority")
    )
    t = tips.select("repo_id", "name", F.col("commit_id").alias("tip")).dropDuplicates(["repo_id", "name"])
    return stored.join(t, ["repo_id", "name"], "left").select(
        "repo_id", "name", F.coalesce("tip", "stored").alias("indexed_commit_id"), "priority"
    )


def remote_tips(remote_refs: DataFrame) -> DataFrame:
    return remote_refs.select("repo_id", F.col("branch").alias("name"), "commit_id")


def repair_checkpoints(tracked_branches: DataFrame, git_commits: DataFrame) -> DataFrame:
    """Null each checkpoint whose commit is not in its own repository's history."""
    known = git_commits.select("repo_id", F.col("commit_id").alias("indexed_commit_id"), F.lit(True).alias("_known")).dropDuplicates(["repo_id", "indexed_commit_id"])
    return tracked_branches.join(known, ["repo_id", "indexed_commit_id"], "left").select(
        "repo_id",
        "name",
        F.when(F.col("_known"), F.col("indexed_commit_id")).alias("indexed_commit_id"),
        "priority",
    )


# ---------------------------------------------------------------- commit queue


def _queue_state(stored_states: str = "states") -> F.Column:
    return F.when(F.array_contains(F.col(stored_states), "Indexed"), F.lit("Indexed")).otherwise(F.lit("NotIndexed"))


def enqueue_commits(commit_queue: DataFrame, found: DataFrame) -> DataFrame:
    """Stored keys keep their state (Indexed if any row says so, else NotIndexed); new keys are NotIndexed.

    ``found`` holds (repo_id, commit_id).
    """
    stored = commit_queue.groupBy("repo_id", "id").agg(F.collect_set("state").alias("states"))
    new = found.select("repo_id", F.col("commit_id").alias("id")).distinct()
    return (
        stored.join(new, ["repo_id", "id"], "full_outer")
        .select("repo_id", "id", _queue_state().alias("state"))
    )


def pending_commits(commit_queue: DataFrame) -> DataFrame:
    """Keys with a row saying exactly NotIndexed and none saying exactly Indexed."""
    return (
        commit_queue.groupBy("repo_id", "id")
        .agg(
            F.max(F.col("state") == "NotIndexed").alias("waiting"),
            F.max(F.col("state") == "Indexed").alias("done"),
        )
        .where(F.col("waiting") & ~F.col("done"))
        .select("repo_id", "id")
    )


def mark_commits_indexed(commit_queue: DataFrame, done: DataFrame) -> DataFrame:
    """Set stored keys in ``done`` (repo_id, commit_id) to Indexed; insert nothing."""
    stored = commit_queue.groupBy("repo_id", "id").agg(F.collect_set("state").alias("states"))
    d = done.select("repo_id", F.col("commit_id").alias("id"), F.lit(True).alias("_done")).dropDuplicates(["repo_id", "id"])
    kept = F.when(F.size("states") == 1, F.col("states")[0]).otherwise(F.lit("NotIndexed"))
    return stored.join(d, ["repo_id", "id"], "left").select(
        "repo_id",
        "id",
        F.when(F.coalesce("_done", F.lit(False)) | F.array_contains("states", "Indexed"), F.lit("Indexed"))
        .otherwise(kept)
        .alias("state"),
    )


def clear_commit_queue(commit_queue: DataFrame, repo_ids: DataFrame) -> DataFrame:
    """Drop the queues of ``repo_ids`` (column repo_id); the file queue is left alone."""
    return commit_queue.join(repo_ids.select("repo_id").distinct(), "repo_id", "left_anti").select("repo_id", "id", "state")


# ---------------------------------------------------------------- file queue


def upsert_file_queue(file_queue: DataFrame, changes: DataFrame) -> DataFrame:
    """Changed keys (repo_id, branch, path, changed_commit_id) replace stored rows with a null indexed commit."""
    key = ["repo_id", "branch", "path"]
    changed = changes.select(*key, "changed_commit_id").dropDuplicates(key).withColumn(
        "indexed_commit_id", F.lit(None).cast("string")
    )
    kept = file_queue.dropDuplicates(key).join(changed.select(*key), key, "left_anti")
    return kept.select(*key, "changed_commit_id", "indexed_commit_id").unionByName(changed)


def _is_pending():
    return F.col("indexed_commit_id").isNull() | (F.col("indexed_commit_id") != F.col("changed_commit_id"))


def pending_files(file_queue: DataFrame) -> DataFrame:
    """Rows whose indexed commit is null or differs from the changed commit."""
    return file_queue.where(_is_pending()).select("repo_id", "branch", "path", "changed_commit_id").distinct()


def mark_files_indexed(file_queue: DataFrame, done: DataFrame) -> DataFrame:
    """Record ``indexed_commit_id = changed_commit_id`` for rows matching ``done`` on the full key.

    ``done`` holds (repo_id, branch, path, changed_commit_id); binary files count too.
    """
    key = ["repo_id", "branch", "path", "changed_commit_id"]
    d = done.select(*key).distinct().withColumn("_done", F.lit(True))
    return (
        file_queue.join(d, key, "left")
        .select(
            *key,
            F.when(F.col("_done"), F.col("changed_commit_id")).otherwise(F.col("indexed_commit_id")).alias("indexed_commit_id"),
        )
        .distinct()
    )


def file_ids(file_queue: DataFrame) -> DataFrame:
    return file_queue.select("repo_id", "path").distinct().withColumn("id", file_id("repo_id", "path"))


# ---------------------------------------------------------------- reports


def index_progress(commit_queue: DataFrame, file_queue: DataFrame) -> DataFrame:
    """Done, pending and percent done per repository for the commit and file stages."""
    commits = commit_queue.groupBy("repo_id", "id").agg(F.max(F.col("state") == "Indexed").alias("done"))
    files = file_queue.groupBy("repo_id", "branch", "path").agg(
        F.max(F.coalesce(F.col("indexed_commit_id") == F.col("changed_commit_id"), F.lit(False))).alias("done")
    )
    parts = [
        commits.select("repo_id", F.lit("commits").alias("stage"), "done"),
        files.select("repo_id", F.lit("files").alias("stage"), "done"),
    ]
    per_key = parts[0].unionByName(parts[1])
    return (
        per_key.groupBy("repo_id", "stage")
        .agg(F.count_if("done").alias("done"), F.count_if(~F.col("done")).alias("pending"))
        .withColumn("percent", F.round(F.col("done") * 100.0 / (F.col("done") + F.col("pending")), 2).cast("double"))
    )


def _key_text(cols: Sequence[str]):
    return F.concat_ws("/", *[F.col(c) for c in cols])


def check_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per problem: ``bad_enum`` per offending row, ``duplicate_key`` per repeated key."""
    enum_cols = {"repositories": ("sync_state", SYNC_STATES), "commit_queue": ("state", COMMIT_STATES)}
    parts = []
    for name, keys in KEYS.items():
        t = tables[name]
        if name in enum_cols:
            col, allowed = enum_cols[name]
            bad = t.where(~F.coalesce(F.col(col).isin(*allowed), F.lit(False)))
            parts.append(
                bad.select(
                    F.lit(name).alias("table_name"),
                    F.lit("bad_enum").alias("problem"),
                    _key_text(keys).alias("key_text"),
                    F.col(col).alias("value"),
                    F.lit(1).cast("bigint").alias("count"),
                )
            )
        parts.append(
            t.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.lit("duplicate_key").alias("problem"),
                _key_text(keys).alias("key_text"),
                F.lit(None).cast("string").alias("value"),
                "count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_repositories(tables: dict[str, DataFrame], repo_ids: DataFrame) -> dict[str, DataFrame]:
    """Each state table without the rows of ``repo_ids`` (column repo_id)."""
    ids = repo_ids.select("repo_id").distinct()
    out = {}
    for name, t in tables.items():
        col = "id" if name == "repositories" else "repo_id"
        out[name] = t.join(ids.withColumnRenamed("repo_id", col), col, "left_anti").select(*t.columns)
    return out


def tagged_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_text) for every row of the state tables."""
    parts = [tables[n].select(F.lit(n).alias("table_name"), _key_text(KEYS[n]).alias("key_text")) for n in KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
