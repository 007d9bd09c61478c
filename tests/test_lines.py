"""Line blame and the symbol index on small histories, against brute force."""

from __future__ import annotations

import random

from builders import commit, hexid, write_tables
from gitloom.functions import file_id
from gitloom.operators import graph, lines
from gitloom.plans import history
from gitloom.sources.tables import schema
from pyspark.sql import functions as F


def made_up_history(seed: int):
    """Commits with merges, and the text of ``f.txt`` at each (None where it is missing)."""
    rng = random.Random(seed)
    words = [f"line {i}" for i in range(9)] + ["", "  ", "last\r"]
    parents, texts = {}, {}
    for i in range(40):
        name = f"c{i}"
        earlier = list(parents)
        parents[name] = rng.sample(earlier[-6:], min(len(earlier), rng.choice((1, 1, 1, 2, 3)))) if i else []
        if i % 13 == 5:
            parents[name] = [f"missing{i}"]
        if not i or rng.random() < 0.7:
            texts[name] = None if rng.random() < 0.1 else "\n".join(rng.sample(words, rng.randrange(1, 8)))
        else:
            texts[name] = texts.get(parents[name][0])
    texts[name] = texts[name] or "line 1\nline 2"
    return parents, texts, {n: rng.randrange(20) for n in parents}


def brute_blame(parents, texts, times, tip):
    def held(name):
        return set((texts.get(name) or "").split("\n")) - {""}

    reached, stack = set(), [tip]
    while stack:
        if (c := stack.pop()) in parents and c not in reached:
            reached.add(c)
            stack += parents[c]
    return {
        (line, max((times[c], hexid(c)) for c in reached if line in held(c) and not any(line in held(p) for p in parents[c]))[1])
        for line in held(tip)
    }


def test_blame_equals_brute_force(spark):
    tables = {"git_commits": [], "git_trees": [], "git_blobs": {}, "tracked_branches": [], "remote_refs": []}
    expected = set()
    for seed in range(6):
        repo = hexid(f"repo{seed}")
        parents, texts, times = made_up_history(seed)
        for name, above in parents.items():
            tables["git_commits"].append(commit(repo, hexid(name), [hexid(p) for p in above], times[name], hexid(f"t{seed}{name}")))
            if texts[name] is not None:
                blob = hexid("text " + texts[name])
                tables["git_blobs"][blob] = bytearray(texts[name].encode())
                tables["git_trees"].append((repo, hexid(f"t{seed}{name}"), bytearray(b"f.txt"), "blob", blob, "100644"))
        tip = list(parents)[-1]
        tables["tracked_branches"].append((repo, "main", None, 0))
        tables["remote_refs"].append((repo, "main", hexid(tip)))
        expected |= {(repo, *row) for row in brute_blame(parents, texts, times, tip)}
    root = write_tables(spark, tables | {"git_blobs": list(tables["git_blobs"].items())})
    found = history.blame_lines(spark, root).select("repo_id", "line", "commit_id").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_symbols_of_both_languages_and_other_files(spark):
    python = "def load(x):\n\tclass  Store: pass\n  def load(y): return load(Store)\ndefine(load)\n# def hidden\n"
    rust = "pub fn load_all() {}\r\npub  fn spaced() {}\nconst MAX_1: u8 = load;\nlet Store = MAX_1 + 9MAX_1;\nfn 9x\n"
    files = [("r", "a/x.py", python), ("r", "y.rs", rust), ("r", "notes.md", "Store load load\ndef load"), ("s", "z.md", "load"), ("r", "e.py", "")]
    df = spark.createDataFrame(files, "repo_id string, path string, text string").withColumn("id", file_id("repo_id", "path"))
    found = lines.symbol_index(df).select("repo_id", "symbol", "path", "defined_at", "uses").collect()
    assert sorted(map(tuple, found)) == [
        ("r", "MAX_1", "y.rs", [3], 1),
        ("r", "Store", "a/x.py", [2], 1),
        ("r", "Store", "notes.md", [], 1),
        ("r", "Store", "y.rs", [], 1),
        ("r", "load", "a/x.py", [1, 3], 2),
        ("r", "load", "notes.md", [], 3),
        ("r", "load", "y.rs", [], 1),
        ("r", "load_all", "y.rs", [1], 0),
    ]
    assert lines.symbol_index(df.where(F.lit(False))).isEmpty()


def test_regular_expressions_see_whole_lines(spark):
    texts = ["one\r\ntwo\n\nend$", "one\n", "", "\n", "a b\rc", "one\ntwo\x00"]
    blobs = [(str(i), bytearray(t.encode())) for i, t in enumerate(texts)] * 2
    df = spark.createDataFrame(blobs, "blob_id string, content binary")
    patterns = ["^one$", "^one.$", "^$", "a.b.c", r"e\nt", "one", "one"]
    assert sorted(tuple(r) for r in lines.matching_lines(df, patterns).collect()) == [
        ("0", "^$", 3, ""),
        ("0", "^one.$", 1, "one\r"),
        ("0", "one", 1, "one\r"),
        ("1", "^one$", 1, "one"),
        ("1", "one", 1, "one"),
        ("3", "^$", 1, ""),
        ("4", "a.b.c", 1, "a b\rc"),
    ]


def test_families_join_through_others(spark):
    commits = [("c", "1"), ("b", "1"), ("b", "2"), ("a", "2"), ("a", "3"), ("a", "3"), ("z", "9")]
    df = spark.createDataFrame([commit(r, c, []) for r, c in commits], schema("git_commits"))
    assert sorted(map(tuple, graph.repository_families(df).collect())) == [
        ("a", "a", 3, 2, 1), ("b", "a", 3, 2, 0), ("c", "a", 3, 1, 0), ("z", "z", 1, 1, 1)
    ]
