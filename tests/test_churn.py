"""Files that change together and lines added and deleted, against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from builders import commit
from gitloom.operators import churn
from gitloom.sources.tables import schema


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_co_changed_files_equal_brute_force(spark, monkeypatch, at_least):
    monkeypatch.setattr(churn, "PATHS_TO_A_PART", 3)
    rng = random.Random(at_least)
    paths = [f"p{i}" for i in range(8)] + ["é", "z/a"]
    # The last commits change everything; one in five is a merge and doesn't count.
    held = {f"c{i}": rng.sample(paths, rng.choice((1, 2, 3, 5)) if i < 28 else len(paths)) for i in range(30)}
    parents = {c: ["x"] * (2 if i % 5 == 4 else 1) for i, c in enumerate(held)}
    commits = spark.createDataFrame([commit("r", c, parents[c]) for c in held] * 2, schema("git_commits"))
    changes = spark.createDataFrame([("r", c, p) for c in held for p in held[c]], "repo_id string, commit_id string, path string")
    counted = [set(held[c]) for c in held if len(parents[c]) == 1]
    expected = []
    for a, b in combinations(sorted(paths), 2):
        together = sum({a, b} <= c for c in counted)
        if together >= at_least:
            expected.append(("r", a, b, together, sum(a in c for c in counted), sum(b in c for c in counted)))
    assert sorted(map(tuple, churn.co_changed_files(changes, commits, at_least).collect())) == expected


def common_by_table(a: list[bytes], b: list[bytes]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


@pytest.mark.parametrize("lines_to_a_pass", [1, 3, 7, 10_000])
def test_common_lines_equal_brute_force(monkeypatch, lines_to_a_pass):
    monkeypatch.setattr(churn, "LINES_TO_A_PASS", lines_to_a_pass)
    rng = random.Random(lines_to_a_pass)
    for _ in range(300):
        old, new = ("\n".join(rng.choices(["a", "b", "", "c\r", "é"], k=rng.randrange(14))).encode() for _ in range(2))
        assert churn.common_lines(old, new) == common_by_table(churn.split_lines(old), churn.split_lines(new))


def test_line_stats_of_each_kind_of_change(spark):
    blobs = {"a": b"1\n2\n3", "b": b"2\n1\n3\n", "empty": b"", "bin": b"1\n\0", "latin": b"\xff\n\xfe\n"}
    changes = [
        ("add", None, "a"), ("delete", "b", None), ("edit", "a", "b"), ("fill", "empty", "latin"), ("touch", None, "empty"),
        ("binary", "a", "bin"), ("missing", "gone", "a"), ("new binary", None, "bin"), ("lost", "gone", None),
    ]
    rows = [("r", name, 0, "p", "x", "s", old, new) for name, old, new in changes]
    names = "repo_id string, commit_id string, ord int, path string, parent_id string, status string, old_id string, new_id string"
    held = spark.createDataFrame([(k, bytearray(v)) for k, v in blobs.items()] * 2, schema("git_blobs"))
    got = churn.commit_line_stats(spark.createDataFrame(rows, names), held)
    assert {r.commit_id: (r.added, r.deleted) for r in got.collect()} == {
        "add": (3, 0), "delete": (0, 3), "edit": (2, 2), "fill": (2, 0), "touch": (0, 0),
        "binary": (None, None), "missing": (None, None), "new binary": (None, None), "lost": (None, None),
    }
    assert got.columns == ["repo_id", "commit_id", "ord", "path", "parent_id", "status", "added", "deleted"]
