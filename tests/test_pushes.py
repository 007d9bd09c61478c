"""Jobs over the update stream: updates that come late, twice or after a restart change nothing in the end."""

from __future__ import annotations

import os
import random
import shutil
import tempfile
from datetime import datetime, timedelta

import pytest
from gitloom.operators import graph
from gitloom.sources.tables import schema
from gitloom.streaming import pushes
from builders import commit


def reached(parents: dict[str, list[str]], start: str) -> set[str]:
    seen, stack = set(), [start]
    while stack:
        if (c := stack.pop()) in parents and c not in seen:
            seen.add(c)
            stack += parents[c]
    return seen


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_pushes_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    parents: dict[str, list[str]] = {}
    for i in range(60):
        earlier = list(parents)[-8:]
        parents[f"c{i:02}"] = rng.sample(earlier, min(len(earlier), rng.choice((1, 1, 1, 2, 3)))) + ["missing"] * (i % 17 == 3)
    updates = []
    for i in range(25):
        when = datetime(2020, 1, 1) + timedelta(seconds=rng.randrange(12))
        updates.append((i, "r", f"b{i % 4}", rng.choice([*parents, "gone"]), i, when))
    lines = graph.lay_out(spark.createDataFrame([commit("r", c, p) for c, p in parents.items()], schema("git_commits")))
    found = pushes.first_pushes(lines, spark.createDataFrame(updates * 2, schema("ref_updates")))
    expected = {}
    for update in sorted(updates, key=lambda u: (u[5], u[0]), reverse=True):
        expected |= dict.fromkeys(reached(parents, update[3]), update[0])
    rows = found.select("commit_id", "first.update_id").collect()
    assert len(rows) == len(expected) and dict(map(tuple, rows)) == expected


@pytest.mark.parametrize("job", [pushes.commit_arrivals, pushes.watch_strings])
def test_late_and_repeated_updates_give_the_same_rows(spark, tiny, job):
    """The later half arrives first; the rest comes after a restart, with some updates again."""
    root, state = tempfile.mkdtemp(prefix="gitloom-pushes-"), tempfile.mkdtemp(prefix="gitloom-pushes-state-")
    for name in ("git_commits", "git_trees", "git_blobs", "tracked_branches"):
        shutil.copy(os.path.join(tiny, f"{name}.parquet"), root)
    updates = spark.read.schema(schema("ref_updates")).parquet(os.path.join(tiny, "ref_updates.parquet"))
    folder = os.path.join(root, "ref_updates.parquet")
    updates.where("seq % 2 = 0 or seq > 4").write.parquet(folder)
    first = job(spark, root, state_root=state).collect()
    updates.where("seq % 2 = 1 or seq = 2").write.mode("append").parquet(folder)
    second = job(spark, root, state_root=state).collect()
    assert sorted(map(str, second)) == sorted(map(str, job(spark, tiny).collect()))
    assert first and sorted(map(str, first)) != sorted(map(str, second))
    assert sorted(map(str, job(spark, root, state_root=state).collect())) == sorted(map(str, second))
