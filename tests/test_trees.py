"""Tree listing and diffs on built trees, against brute force."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from gitloom.operators import trees
from gitloom.plans import history
from gitloom.sources.tables import Tables
from builders import commit, hexid, write_tables

REPO = hexid("repo")


def entry(tree, name: bytes, kind, obj, mode):
    return (REPO, tree, name, kind, obj, mode)


def build():
    """Two root trees: old and new.

    old: a.txt, mode.sh, dir/b.txt, swap (blob), \\xff.bin (not UTF-8), \\xfe/ (folder, not UTF-8), sub (submodule)
    new: a.txt edited, mode.sh executable, dir/b.txt same, swap/ folder with c.txt, new.txt, sub (submodule)
    """
    old, new = hexid("old"), hexid("new")
    d, bad, sw = hexid("dir"), hexid("bad"), hexid("swap")
    rows = [
        entry(old, b"a.txt", "blob", hexid("a1"), "100644"),
        entry(old, b"mode.sh", "blob", hexid("m"), "100644"),
        entry(old, b"dir", "tree", d, "040000"),
        entry(d, b"b.txt", "blob", hexid("b"), "100644"),
        entry(old, b"swap", "blob", hexid("s"), "100644"),
        entry(old, b"\xff.bin", "blob", hexid("x"), "100644"),
        entry(old, b"\xfe", "tree", bad, "040000"),
        entry(bad, b"under.txt", "blob", hexid("u"), "100644"),
        entry(old, b"sub", "commit", hexid("ext"), "160000"),
        entry(new, b"a.txt", "blob", hexid("a2"), "100644"),
        entry(new, b"mode.sh", "blob", hexid("m"), "100755"),
        entry(new, b"dir", "tree", d, "040000"),
        entry(new, b"swap", "tree", sw, "040000"),
        entry(sw, b"c.txt", "blob", hexid("c"), "100644"),
        entry(new, b"new.txt", "blob", hexid("n"), "100644"),
        entry(new, b"sub", "commit", hexid("ext2"), "160000"),
    ]
    # A repeated row counts once.
    rows.append(rows[0])
    return rows, old, new


def brute_blobs(rows, root):
    by_tree = {}
    for r in rows:
        by_tree.setdefault(r[1], {})[r[2]] = r
    out = {}

    def walk(tree, prefix):
        for name, r in by_tree.get(tree, {}).items():
            try:
                text = name.decode("utf-8")
            except UnicodeDecodeError:
                continue
            path = prefix + text
            if r[3] == "blob":
                out[path] = r[4]
            elif r[3] == "tree":
                walk(r[4], path + "/")

    walk(root, "")
    return out


def test_diff_matches_brute_force(spark):
    rows, old, new = build()
    root = write_tables(spark, {"git_trees": rows})
    entries = trees.tree_entries(spark.read.parquet(f"{root}/git_trees.parquet"))
    pairs = spark.createDataFrame([(REPO, old, new), (REPO, trees.EMPTY_TREE, new)], "repo_id STRING, old_root STRING, new_root STRING")
    got = {(r.old_root, r.path, r.status, r.old_id, r.new_id) for r in trees.diff_tree_pairs(pairs, entries).collect()}
    want = set()
    for old_root in (old, trees.EMPTY_TREE):
        a, b = brute_blobs(rows, old_root), brute_blobs(rows, new)
        for p in a.keys() | b.keys():
            if p not in b:
                want.add((old_root, p, "Deleted", a[p], None))
            elif p not in a:
                want.add((old_root, p, "Added", None, b[p]))
            elif a[p] != b[p]:
                want.add((old_root, p, "Modified", a[p], b[p]))
    assert got == want
    # The mode-only change, the unchanged folder and the submodule give no row.
    assert not {p for o, p, *_ in got if o == old and p in ("mode.sh", "dir/b.txt", "sub")}


def test_flatten_keeps_raw_names(spark):
    rows, old, new = build()
    tip = hexid("tip")
    root = write_tables(
        spark,
        {
            "git_trees": rows,
            "git_commits": [commit(REPO, tip, [], 0, tree=old)],
            "tracked_branches": [(REPO, "main", None, 0)],
            "remote_refs": [(REPO, "main", tip)],
        },
    )
    paths = {bytes(r.path) for r in history.flatten_trees(spark, root).collect()}
    assert b"\xfe/under.txt" in paths and b"\xff.bin" in paths and b"sub" in paths and b"dir" in paths
    snap = {r.path for r in history.branch_snapshots(spark, root).collect()}
    assert snap == {"a.txt", "mode.sh", "dir/b.txt", "swap"}


def test_folders_that_hold_themselves_are_refused(spark):
    """Corrupt trees: below some sound folders lies a ring of three."""
    ids = [hexid(f"folder {i}") for i in range(8)]
    chain = [entry(a, b"next", "tree", b, "040000") for a, b in zip(ids, [*ids[1:], ids[5]], strict=True)]
    schema = "repo_id string, tree_id string, name binary, kind string, object_id string, mode string"
    entries = trees.tree_entries(spark.createDataFrame(chain, schema))
    roots = spark.createDataFrame([(REPO, ids[0])], "repo_id string, root_tree_id string")
    with pytest.raises(ValueError, match="holds itself"):
        trees.flatten(roots, entries)
    pairs = roots.select("repo_id", F.lit(trees.EMPTY_TREE).alias("old_root"), F.col("root_tree_id").alias("new_root"))
    with pytest.raises(ValueError, match="holds itself"):
        trees.diff_tree_pairs(pairs, entries)
    assert trees.reachable_trees(roots.withColumnRenamed("root_tree_id", "tree_id"), entries).count() == 8


def test_tree_entries_are_not_broadcast(tiny, spark):
    entries = trees.tree_entries(Tables(spark, tiny).git_trees)
    found = trees.entries_in(entries.select("repo_id", "tree_id").distinct(), entries)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert "SortMergeJoin" in plan.getvalue()
    assert "BroadcastExchange" not in plan.getvalue()


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_entries_are_shuffled_once_for_dedup_and_join(spark):
    rows, old, _ = build()
    root = write_tables(spark, {"git_trees": rows})
    folders = spark.createDataFrame([(REPO, old)], "repo_id STRING, tree_id STRING")
    joined = trees.entries_in(folders, trees.tree_entries(Tables(spark, root).git_trees))
    # One shuffle for the folders, one for the entries.
    assert shuffles(joined) == 2
    assert joined.count() == 5


def test_changes_keep_what_comes_with_their_pair(spark):
    rows, old, new = build()
    root = write_tables(spark, {"git_trees": rows})
    entries = trees.tree_entries(Tables(spark, root).git_trees)
    # Two commits that made the same change.
    pairs = spark.createDataFrame(
        [(REPO, old, new, "one"), (REPO, old, new, "two")], "repo_id STRING, old_root STRING, new_root STRING, commit_id STRING"
    )
    got = {(r.commit_id, r.path, r.status) for r in trees.changes_between(pairs, entries).collect()}
    changed = {("a.txt", "Modified"), ("swap", "Deleted"), ("swap/c.txt", "Added"), ("new.txt", "Added")}
    assert got == {(c, *change) for c in ("one", "two") for change in changed}


def test_entries_are_shuffled_with_short_ids(spark):
    rows, *_ = build()
    root = write_tables(spark, {"git_trees": rows})
    plan = trees.tree_entries(Tables(spark, root).git_trees)._jdf.queryExecution().executedPlan().toString()
    # The plan starts with what is done last.
    assert "unhex" in plan[plan.index("Exchange hashpartitioning") :]
