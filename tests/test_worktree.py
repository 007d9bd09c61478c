"""Working trees: readable UTF-8 files are indexed, the rest stay pending."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from gitloom.sources.tables import schema
from gitloom.sources.worktree import index_worktree_files, read_pending, read_worktree, worktree_file
from builders import hexid


def test_index_worktree(spark):
    root = tempfile.mkdtemp(prefix="gitloom-worktree-")
    repo, tip = hexid("r"), hexid("tip")
    files = {
        ("main", "ok.txt"): "plain text\r\n".encode(),
        ("main", ".hidden"): b"dot file",
        ("feature/x", "_under.md"): "café".encode(),
        ("main", "bad.txt"): b"\xff\xfe bad bytes",
    }
    for (branch, path), data in files.items():
        target = worktree_file(root, repo, branch, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(data)
    queue = spark.createDataFrame(
        [
            (repo, "main", "ok.txt", tip, None),
            (repo, "main", ".hidden", tip, None),
            (repo, "feature/x", "_under.md", tip, hexid("older")),
            (repo, "main", "bad.txt", tip, None),
            (repo, "main", "missing.txt", tip, None),
            (repo, "main", "done.txt", tip, tip),
        ],
        schema("file_queue"),
    )
    docs, new_queue = index_worktree_files(queue, root)
    got = {(r.branch, r.path): r.text for r in docs.collect()}
    assert got == {
        ("main", "ok.txt"): "plain text\r\n",
        ("main", ".hidden"): "dot file",
        ("feature/x", "_under.md"): "café",
    }
    state = {(r.branch, r.path): r.indexed_commit_id for r in new_queue.collect()}
    assert state[("main", "ok.txt")] == tip and state[("feature/x", "_under.md")] == tip
    assert state[("main", "bad.txt")] is None and state[("main", "missing.txt")] is None

    listed = {r.path: r.text for r in read_worktree(spark, root).collect()}
    assert listed[f"{repo}/main/ok.txt"] == "plain text\r\n"
    assert not any(p.endswith("bad.txt") for p in listed)
    assert {f"{repo}/main/.hidden", f"{repo}/feature%2Fx/_under.md"} <= set(listed)


def test_names_are_read_as_they_are(spark):
    root = tempfile.mkdtemp(prefix="gitloom-worktree-")
    names = [".hid", "_u.py", "a+b.txt", "100%.txt", "two words.txt", "%41.txt", "deep/er/.x/é.txt", "empty"]
    for name in names:
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as fh:
            fh.write("" if name == "empty" else name)
    os.symlink(os.path.join(root, "nowhere"), os.path.join(root, "broken"))
    got = {r.path: (r.text, r.size) for r in read_worktree(spark, root).collect()}
    assert got == {n: ("", 0) if n == "empty" else (n, len(n.encode())) for n in names}


def test_files_are_read_by_several_tasks(spark):
    root = tempfile.mkdtemp(prefix="gitloom-worktree-")
    for i in range(40):
        with open(os.path.join(root, f"{i}.txt"), "w") as fh:
            fh.write(str(i))
    read = read_worktree(spark, root).select("text", F.spark_partition_id().alias("task")).collect()
    assert sorted(int(r.text) for r in read) == list(range(40))
    assert len({r.task for r in read}) > 1


def test_pending_files_are_read_by_several_tasks(spark):
    root, repo, tip = tempfile.mkdtemp(prefix="gitloom-worktree-"), hexid("r"), hexid("tip")
    for i in range(40):
        target = worktree_file(root, repo, "main", f"{i}.txt")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w") as fh:
            fh.write(str(i))
    too_long = "x" * 300
    names = [f"{i}.txt" for i in range(40)] + [too_long]
    queue = spark.createDataFrame([(repo, "main", n, tip, None) for n in names], schema("file_queue"))
    read = read_pending(queue, root).select("path", "error", F.spark_partition_id().alias("task")).collect()
    assert {r.path: r.error for r in read} == {n: "OSError" if n == too_long else None for n in names}
    assert len({r.task for r in read}) > 1
