"""Reading a real git repository with git in Spark tasks, compared with git's own answers."""

from __future__ import annotations

import os
import shutil
import subprocess
import tempfile

import pytest
from pyspark.sql import functions as F

from gitloom.operators import graph, trees
from gitloom.sources import mirrors

pytestmark = pytest.mark.skipif(shutil.which("git") is None, reason="git is not installed")


def git(path, *args, env=None):
    full = dict(os.environ, GIT_CONFIG_NOSYSTEM="1", HOME=path, **(env or {}))
    return subprocess.run(["git", "-C", path, *args], check=True, capture_output=True, env=full).stdout


def commit_all(path, message, when):
    stamp = {"GIT_AUTHOR_DATE": when, "GIT_COMMITTER_DATE": when}
    git(path, "add", "-A")
    git(path, "commit", "-q", "-m", message, env=stamp)


@pytest.fixture(scope="module")
def repo():
    path = tempfile.mkdtemp(prefix="gitloom-mirror-")
    git(path, "init", "-q", "-b", "main")
    git(path, "config", "user.name", "Ann Example")
    git(path, "config", "user.email", "ann@example.org")
    with open(os.path.join(path, "a.txt"), "w") as fh:
        fh.write("first\n")
    os.makedirs(os.path.join(path, "src"))
    with open(os.path.join(path, "src", "lib.rs"), "w") as fh:
        fh.write("fn main() {}\n")
    commit_all(path, "root", "2015-10-01T00:00:00+05:30")
    git(path, "checkout", "-q", "-b", "side")
    # A file name that is not UTF-8 (Latin-1 bytes), made up for the test.
    with open(os.path.join(path.encode(), b"caf\xe9.txt"), "wb") as fh:
        fh.write(b"latin\n")
    os.symlink("a.txt", os.path.join(path, "link"))
    commit_all(path, "side work", "2015-10-02T00:00:00-03:30")
    git(path, "checkout", "-q", "main")
    with open(os.path.join(path, "a.txt"), "a") as fh:
        fh.write("second\n")
    commit_all(path, "main work", "2015-10-03T00:00:00+00:00")
    git(path, "merge", "-q", "--no-ff", "-m", "merge side", "side", env={"GIT_COMMITTER_DATE": "2015-10-04T00:00:00+00:00", "GIT_AUTHOR_DATE": "2015-10-04T00:00:00+00:00"})
    return path


def test_refs_commits_trees_blobs(spark, repo):
    m = spark.createDataFrame([("r1", repo)], "repo_id STRING, path STRING")
    refs = {(r.branch, r.commit_id) for r in mirrors.read_refs(m).collect()}
    head = git(repo, "rev-parse", "HEAD").decode().strip()
    side = git(repo, "rev-parse", "side").decode().strip()
    assert refs == {("main", head), ("side", side), ("HEAD", head)}

    commits = mirrors.read_commits(m)
    rows = {r.commit_id: r for r in commits.collect()}
    assert set(rows) == set(git(repo, "rev-list", "--all").decode().split())
    merge = rows[head]
    assert merge.parent_ids == git(repo, "rev-list", "--parents", "-n", "1", "HEAD").decode().split()[1:]
    assert merge.tree_id == git(repo, "rev-parse", "HEAD^{tree}").decode().strip()
    first = rows[git(repo, "rev-list", "--max-parents=0", "HEAD").decode().strip()]
    assert (first.epoch_seconds, first.offset_minutes) == (1443637800, 330)
    assert first.author_name == "Ann Example" and first.message == "root\n"
    assert rows[side].offset_minutes == -210

    git_trees = mirrors.read_trees(m)
    git_blobs = mirrors.read_blobs(m)
    roots = spark.createDataFrame([("r1", merge.tree_id)], "repo_id STRING, root_tree_id STRING")
    flat = trees.flatten(roots, trees.tree_entries(git_trees, raw=True), raw=True)
    listed = {}
    for line in git(repo, "ls-tree", "-r", "-z", "HEAD").split(b"\0"):
        if line:
            meta, name = line.split(b"\t", 1)
            listed[name] = meta.split(b" ")[2].decode()
    got = {bytes(r.path): r.object_id for r in flat.where("kind = 'blob'").collect()}
    assert got == listed
    assert b"caf\xe9.txt" in got
    link_mode = {r.mode for r in flat.where(F.col("path") == F.lit(bytearray(b"link"))).collect()}
    assert link_mode == {"120000"}
    content = {r.blob_id: bytes(r.content) for r in git_blobs.collect()}
    assert content[listed[b"a.txt"]] == b"first\nsecond\n"

    # The tables read from the mirror feed the history jobs as they are.
    heads = spark.createDataFrame([("r1", "main", head)], "repo_id STRING, name STRING, tip_id STRING")
    reach = graph.reachable(graph.lay_out(commits), heads)
    assert reach.count() == len(rows)
