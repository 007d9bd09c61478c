"""Trees: entries, flattening to paths, snapshots and diffs.

Tree rows are ``(repo_id, tree_id, name, kind, object_id, mode)``, one per
direct entry.  Every descent here is one join per folder level (trees are
shallow compared with histories), checkpointed per level.

Two ways to get at paths:

* ``flatten`` lists every entry under a set of root trees, for snapshots at
  branch tips.  It descends through folders only; their entries are joined once
  at the end, from the same held table.
* ``changes_between`` compares two trees by descending *only* where subtree
  ids differ, so a per-commit diff costs what changed, not the size of the
  tree.  This is what makes diffs for every commit of a history affordable.

Names are raw bytes.  Unless ``raw`` is asked for, an entry whose name is not
valid UTF-8 is dropped together with everything under it, and names become
strings.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gitloom.checkpoints import cut
from gitloom.functions import packed, unpacked

# So many repository ids fit in a broadcast of half a megabyte.
FEW_REPOSITORIES = 10_000
# Stand-in for "no tree" in a diff pair, so join keys are never null.
EMPTY_TREE = ""


def held_entries(entries: DataFrame, starts: DataFrame) -> DataFrame:
    """``entries`` held hash-partitioned and sorted on (repo_id, tree_id) for one descent.

    Where the descent begins in few repositories (``starts``), only theirs are held.
    Many are not worth a shuffle by repository, in which a large one would meet in one task.

    Every level of a descent joins its frontier with the entries; held this
    way, a level shuffles only its frontier, and a lost executor reads its part
    again.  Callers unpersist the entries when the descent ends.

    Adaptive execution may re-plan a cached query, so by default Spark hides a
    cached plan's partitioning from joins; that setting is off only while this
    one plan is cached.
    """
    repos = starts.select("repo_id").distinct()
    if repos.count() <= FEW_REPOSITORIES:
        entries = entries.join(F.broadcast(repos), "repo_id", "left_semi")
    conf = entries.sparkSession.conf
    key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    parts = int(conf.get("spark.sql.shuffle.partitions"))
    before = conf.get(key, None)
    conf.set(key, "false")
    try:
        held = entries.repartition(parts, "repo_id", "tree_id").sortWithinPartitions("repo_id", "tree_id").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        held.count()
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)
    return held


def tree_entries(git_trees: DataFrame, raw: bool = False) -> DataFrame:
    """Distinct entries.  With ``raw`` the name stays binary; otherwise only
    valid UTF-8 names are kept, as strings.

    Rows are dealt by folder: copies meet there, and so do later joins by folder,
    which would otherwise shuffle all entries once more."""
    short = git_trees.withColumn("object_id", packed("object_id"))
    entries = short.repartition("repo_id", "tree_id").dropDuplicates(["repo_id", "tree_id", "name"])
    entries = entries.withColumn("object_id", unpacked("object_id"))
    if raw:
        return entries
    text = F.col("name").cast("string")
    return entries.where(F.is_valid_utf8(text)).withColumn("name", text)


def mark_at(level: int, mark: str, here: Column) -> Column:
    """The folder that the next levels of a descent compare themselves with.

    It moves to the present folder at levels 1, 2, 4, 8 and so on.  Corrupt trees
    may hold themselves; a descent that goes round such a ring meets its mark
    again within about twice the ring's length, however deep the ring lies.
    """
    return here if level & (level - 1) == 0 else F.col(mark)


def refuse_rings(level: DataFrame, ring: Column) -> None:
    """Stop a descent that has come back to a folder it is inside of."""
    found = level.where(ring).select("repo_id").first()
    if found:
        raise ValueError(f"a folder of repository {found['repo_id']} holds itself")


def entries_in(folders: DataFrame, entries: DataFrame) -> DataFrame:
    """``folders`` (repo_id, tree_id, ...) with all their entries.

    Tree entries take up to thirty times more memory than their Parquet files, so
    Spark, which goes by the files, would broadcast far too many of them.
    """
    listed = entries.select("repo_id", "tree_id", "name", "kind", "object_id", "mode")
    return folders.join(listed.hint("merge"), ["repo_id", "tree_id"])


def flatten(roots: DataFrame, entries: DataFrame, raw: bool = False) -> DataFrame:
    """Every entry under each ``(repo_id, root_tree_id)``, folders included.

    Returns ``(repo_id, root_tree_id, path, kind, object_id, mode)``; ``path``
    is binary when ``raw`` (names joined by byte ``/``), else a string.
    """
    roots = cut(roots.select("repo_id", "root_tree_id").distinct())
    sep, start = (F.lit(bytearray(b"/")), F.lit(bytearray())) if raw else (F.lit("/"), F.lit(""))
    held = held_entries(entries.select("repo_id", "tree_id", "name", "kind", "object_id", "mode"), roots)
    inner = held.where(F.col("kind") == "tree").select("repo_id", "tree_id", "name", "object_id")
    level = roots.select(
        "repo_id", "root_tree_id", F.col("root_tree_id").alias("tree_id"), start.alias("prefix"), F.lit("").alias("mark")
    )
    folders, depth = level, 0
    try:
        while True:
            depth += 1
            level = cut(
                level.withColumn("mark", mark_at(depth, "mark", F.col("tree_id")))
                .join(inner, ["repo_id", "tree_id"])
                .select(
                    "repo_id",
                    "root_tree_id",
                    F.col("object_id").alias("tree_id"),
                    F.concat("prefix", "name", sep).alias("prefix"),
                    "mark",
                )
            )
            if level.isEmpty():
                break
            refuse_rings(level, F.col("tree_id") == F.col("mark"))
            folders = folders.unionByName(level)
        listed = entries_in(folders.drop("mark"), held)
        return cut(listed.select("repo_id", "root_tree_id", F.concat("prefix", "name").alias("path"), "kind", "object_id", "mode"))
    finally:
        held.unpersist()


def blobs_under(roots: DataFrame, entries: DataFrame) -> DataFrame:
    """Blob paths (symlinks included, submodules and folders not) under each root."""
    return flatten(roots, entries).where(F.col("kind") == "blob").drop("kind")


def reachable_trees(roots: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct ``(repo_id, tree_id)`` reachable from root trees through tree entries.

    Works on ids only, so a subtree shared by many roots is visited once.
    """
    visited = cut(roots.select("repo_id", "tree_id").distinct())
    frontier = visited
    subtrees = held_entries(entries.where(F.col("kind") == "tree").select("repo_id", "tree_id", "object_id"), visited)
    try:
        while True:
            nxt = cut(
                frontier.join(subtrees, ["repo_id", "tree_id"])
                .select("repo_id", F.col("object_id").alias("tree_id"))
                .distinct()
                .join(visited, ["repo_id", "tree_id"], "left_anti")
            )
            if nxt.isEmpty():
                break
            visited = cut(visited.unionByName(nxt))
            frontier = nxt
    finally:
        subtrees.unpersist()
    return visited


def diff_tree_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Blob changes between trees, by object id, once for each distinct pair.

    ``pairs`` holds ``(repo_id, old_root, new_root)``; ``EMPTY_TREE`` stands for
    no tree.  Returns ``(repo_id, old_root, new_root, path, status, old_id,
    new_id)``; see ``changes_between``.
    """
    return changes_between(pairs.select("repo_id", "old_root", "new_root").distinct(), entries)


def changes_between(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Each row of ``pairs`` (repo_id, old_root, new_root, ...) with the blob changes between its trees.

    Adds ``(path, status, old_id, new_id)`` with status ``Added``, ``Deleted`` or
    ``Modified``.  Identical subtrees are skipped, a mode-only change gives no row,
    and a name that is a blob on one side and a folder or submodule on the other gives a
    deletion or addition of the blob plus the folder's contents.

    Most entries of two versions of a folder are the same.  So all that is shuffled of an
    entry is its name, its object and the number of the comparison; only what
    differs then learns which pair and folder that was.
    """
    number = F.monotonically_increasing_id()
    pairs = cut(pairs.where(F.col("old_root") != F.col("new_root")).withColumn("_pair", number))
    ent = held_entries(entries.select("repo_id", "tree_id", "name", "kind", packed("object_id").alias("object_id")), pairs)
    none = {"kind": F.lit(None).cast("string"), "id": F.lit(None).cast("binary")}
    state = pairs.select(
        F.col("_pair").alias("number"),
        "_pair",
        "repo_id",
        F.lit("").alias("prefix"),
        F.col("old_root").alias("old_tree"),
        F.col("new_root").alias("new_tree"),
        F.lit("").alias("mark"),
    )
    parts, depth = [], 0
    o_blob = F.coalesce(F.col("o_kind") == "blob", F.lit(False))
    n_blob = F.coalesce(F.col("n_kind") == "blob", F.lit(False))
    o_tree = F.coalesce(F.col("o_kind") == "tree", F.lit(False))
    n_tree = F.coalesce(F.col("n_kind") == "tree", F.lit(False))
    differs = ~((F.col("o_kind") == F.col("n_kind")) & (F.col("o_id") == F.col("n_id")))

    def side(own: str, other: str, tree: str) -> DataFrame:
        """The entries of the folders in column ``tree``, named as one side of the comparison."""
        # "No tree" has no entries; left in, all such rows of a repository would meet in one task.
        folders = state.select("number", "repo_id", F.col(tree).alias("tree_id")).where(F.col("tree_id") != EMPTY_TREE)
        return folders.join(ent, ["repo_id", "tree_id"]).select(
            "number",
            "name",
            F.col("kind").alias(f"{own}_kind"),
            F.col("object_id").alias(f"{own}_id"),
            *[value.alias(f"{other}_{c}") for c, value in none.items()],
        )

    try:
        while True:
            depth += 1
            state = state.withColumn("mark", mark_at(depth, "mark", F.concat_ws(":", "old_tree", "new_tree")))
            # Both sides of a folder meet in one shuffle.
            both = (
                side("o", "n", "old_tree")
                .unionByName(side("n", "o", "new_tree"))
                .repartition("number")
                .groupBy("number", "name")
                .agg(*[F.max(c).alias(c) for c in ("o_kind", "o_id", "n_kind", "n_id")])
                .where(differs | F.col("o_id").isNull() | F.col("n_id").isNull())
            )
            both = cut(
                both.join(state.select("number", "_pair", "repo_id", "prefix", "mark"), "number").select(
                    number.alias("number"),
                    "_pair",
                    "repo_id",
                    F.concat("prefix", "name").alias("path"),
                    "mark",
                    "o_kind",
                    "o_id",
                    "n_kind",
                    "n_id",
                )
            )
            # A blob on both sides with other ids is one Modified row; a blob facing
            # a non-blob is a lone Deleted or Added.
            parts.append(
                both.where(o_blob | n_blob).select(
                    "_pair",
                    "path",
                    F.when(o_blob & n_blob, F.lit("Modified")).when(o_blob, F.lit("Deleted")).otherwise(F.lit("Added")).alias("status"),
                    F.when(o_blob, F.col("o_id")).alias("old_id"),
                    F.when(n_blob, F.col("n_id")).alias("new_id"),
                )
            )
            state = both.where(o_tree | n_tree).select(
                "number",
                "_pair",
                "repo_id",
                F.concat("path", F.lit("/")).alias("prefix"),
                F.when(o_tree, unpacked("o_id")).otherwise(F.lit(EMPTY_TREE)).alias("old_tree"),
                F.when(n_tree, unpacked("n_id")).otherwise(F.lit(EMPTY_TREE)).alias("new_tree"),
                "mark",
            )
            if state.isEmpty():
                break
            refuse_rings(state, F.concat_ws(":", "old_tree", "new_tree") == F.col("mark"))
    finally:
        ent.unpersist()
    changes = reduce(DataFrame.unionByName, parts)
    return (
        pairs.join(changes, "_pair")
        .drop("_pair")
        .withColumns({"old_id": unpacked("old_id"), "new_id": unpacked("new_id")})
    )


def commit_trees(git_commits: DataFrame) -> DataFrame:
    return git_commits.select("repo_id", "commit_id", "tree_id").dropDuplicates(["repo_id", "commit_id"])


def commit_parent_pairs(git_commits: DataFrame, shallow_roots: bool = False) -> DataFrame:
    """(repo_id, commit_id, ord, parent_id, old_root, new_root) for every commit.

    One row per parent that exists in the repository; a root commit (no
    parents) gets one row against the empty tree with ord -1 and a null parent.
    With ``shallow_roots`` so does a commit of which no parent exists, as where
    a shallow clone ends.
    """
    from gitloom.operators.graph import distinct_commits

    commits = distinct_commits(git_commits).select("repo_id", "commit_id", "tree_id", "parent_ids")
    trees = commit_trees(git_commits)
    linked = (
        commits.select("repo_id", "commit_id", F.col("tree_id").alias("new_root"), F.posexplode("parent_ids").alias("ord", "parent_id"))
        .join(
            trees.select("repo_id", F.col("commit_id").alias("parent_id"), F.col("tree_id").alias("old_root")),
            ["repo_id", "parent_id"],
        )
        .select("repo_id", "commit_id", F.col("ord").cast("int").alias("ord"), "parent_id", "old_root", "new_root")
    )
    roots = commits.where(F.size("parent_ids") == 0)
    if shallow_roots:
        roots = commits.join(linked, ["repo_id", "commit_id"], "left_anti")
    roots = roots.select(
        "repo_id",
        "commit_id",
        F.lit(-1).cast("int").alias("ord"),
        F.lit(None).cast("string").alias("parent_id"),
        F.lit(EMPTY_TREE).alias("old_root"),
        F.col("tree_id").alias("new_root"),
    )
    return linked.unionByName(roots)


def commit_changes(git_commits: DataFrame, git_trees: DataFrame) -> DataFrame:
    """Each commit's blob changes against each existing parent; roots against the empty tree."""
    pairs = commit_parent_pairs(git_commits)
    return changes_between(pairs, tree_entries(git_trees)).select(
        "repo_id", "commit_id", "ord", "parent_id", "path", "status", "old_id", "new_id"
    )


def first_checkpoint(tracked_branches: DataFrame) -> DataFrame:
    """(repo_id, name, checkpoint_id): one stored checkpoint per branch key.

    Repeated keys take the row with the lowest priority, then a non-null
    checkpoint, then the smallest id, so the choice is deterministic.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("repo_id", "name").orderBy(
        F.col("priority").asc_nulls_last(), F.col("indexed_commit_id").asc_nulls_last()
    )
    return (
        tracked_branches.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("repo_id", "name", F.col("indexed_commit_id").alias("checkpoint_id"))
    )


def branch_roots(tracked_branches: DataFrame, remote_refs: DataFrame, git_commits: DataFrame) -> DataFrame:
    """(repo_id, name, tip_id, tip_tree, checkpoint_id, old_tree) per tracked branch with a remote tip.

    ``old_tree`` is the checkpoint's tree, or ``EMPTY_TREE`` when the checkpoint
    is null or not in the repository.
    """
    from gitloom.operators.graph import branch_heads

    trees = commit_trees(git_commits)
    heads = branch_heads(tracked_branches, remote_refs)
    return (
        heads.join(first_checkpoint(tracked_branches), ["repo_id", "name"], "left")
        .join(trees.select("repo_id", F.col("commit_id").alias("tip_id"), F.col("tree_id").alias("tip_tree")), ["repo_id", "tip_id"])
        .join(
            trees.select("repo_id", F.col("commit_id").alias("checkpoint_id"), F.col("tree_id").alias("old_tree")),
            ["repo_id", "checkpoint_id"],
            "left",
        )
        .withColumn("old_tree", F.coalesce("old_tree", F.lit(EMPTY_TREE)))
    )


def diff_checkpoint_to_tip(tracked_branches, remote_refs, git_commits, git_trees) -> DataFrame:
    """Added, Deleted and Modified blob paths of each tracked branch since its checkpoint."""
    roots = branch_roots(tracked_branches, remote_refs, git_commits)
    pairs = roots.select("repo_id", "name", F.col("old_tree").alias("old_root"), F.col("tip_tree").alias("new_root"))
    diffs = diff_tree_pairs(pairs, tree_entries(git_trees))
    return pairs.join(diffs, ["repo_id", "old_root", "new_root"]).select(
        "repo_id", "name", "path", "status", "old_id", "new_id"
    )


def tip_blobs(tracked_branches, remote_refs, git_commits, git_trees) -> DataFrame:
    """(repo_id, name, tip_id, path, object_id, mode): every blob at each tracked tip."""
    roots = branch_roots(tracked_branches, remote_refs, git_commits)
    blobs = blobs_under(
        roots.select("repo_id", F.col("tip_tree").alias("root_tree_id")), tree_entries(git_trees)
    )
    return roots.select("repo_id", "name", "tip_id", F.col("tip_tree").alias("root_tree_id")).join(
        blobs, ["repo_id", "root_tree_id"]
    ).drop("root_tree_id")
