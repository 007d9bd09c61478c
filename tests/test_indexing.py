"""Index runs: a rerun changes nothing, and an incremental run equals a rebuild."""

from __future__ import annotations

import tempfile

from builders import commit, hexid, write_tables
from gitloom.plans import history, indexing, search
from gitloom.sources.tables import Tables, table_path


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


URI = "https://code.example.com/two.git"
STATE = ("repositories", "tracked_branches", "commit_queue", "file_queue")


def two_branches(spark):
    """Tables in which branches a and b hold other versions of one file, and a wins; a's next commit renames it."""
    repo, a1, a2, b1 = hexid(URI), hexid("a1"), hexid("a2"), hexid("b1")
    texts = {"a1": (b"f.txt", "text of A"), "a2": (b"g.txt", "text of A"), "b1": (b"f.txt", "text of B")}
    root = write_tables(spark, {
        "git_commits": [commit(repo, a1, [], t=1), commit(repo, a2, [a1], t=2), commit(repo, b1, [], t=1)],
        "git_trees": [(repo, hexid("tree-" + hexid(c)), bytearray(p), "blob", hexid(x), "100644") for c, (p, x) in texts.items()],
        "git_blobs": [(hexid(x), bytearray(x.encode())) for x in ("text of A", "text of B")],
        "git_refs": [], "repo_requests": [], "mirror_probes": [], "ref_updates": [],
        "repositories": [(repo, URI, None, "Cloned", None, None, None)],
        "tracked_branches": [(repo, "a", None, 1), (repo, "b", None, 0)],
        "commit_queue": [(a1, repo, "Indexed")],
        "file_queue": [(repo, "b", "f.txt", hexid("older"), None)],
        "remote_refs": [(repo, "a", a1), (repo, "b", b1)],
    })
    return root, repo, {"a": a1, "a2": a2, "b": b1}


def next_run(spark, root, first, refs=None, priorities=None):
    """Index again after ``first``, with other remote tips or branch priorities; returns the store's folder."""
    later = write_tables(spark, {"remote_refs": refs}) if refs else root

    class Next(Tables):
        def __getattr__(self, name):
            folder = first if name in STATE else later if name == "remote_refs" else root
            df = self.spark.read.parquet(table_path(folder, name))
            if name == "tracked_branches" and priorities:
                df = df.replace(priorities, subset=["priority"])
            return df

    second = tempfile.mkdtemp(prefix="gitloom-run2-") + "/store"
    indexing.run_index(spark, Next(spark, root), second, store_root=first)
    return second


def found_in(spark, store, query):
    """Which files a search of the stored index finds."""
    hits = search.search_store(spark, store, [query]).where("doc_type = 'file'")
    return rows(hits.join(spark.read.parquet(table_path(store, "file_docs")), ["repo_id", "id"]), ["path", "text"])


def test_last_change_where_a_shallow_history_ends(spark):
    repo = hexid("shallow")
    trees = [(repo, hexid(t), bytearray(p), "blob", hexid(p.decode()), "100644") for t, p in (("t1", b"f"), ("t2", b"f"), ("t2", b"g"))]
    root = write_tables(spark, {
        "git_commits": [commit(repo, hexid("c1"), [hexid("gone")], 1, hexid("t1")), commit(repo, hexid("c2"), [hexid("c1")], 2, hexid("t2"))],
        "git_trees": trees, "tracked_branches": [(repo, "main", None, 0)], "remote_refs": [(repo, "main", hexid("c2"))],
    })
    found = history.last_change_per_path(spark, root)
    assert rows(found, ["path", "changed_commit_id"]) == [("f", hexid("c1")), ("g", hexid("c2"))]
