"""Ancestor walks and merge bases on built histories, against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gitloom.operators import graph
from gitloom.plans import history
from gitloom.sources.tables import schema
from builders import commit, hexid, write_tables

REPO = hexid("repo")
FORK = hexid("fork")


def build_history():
    """A 150-commit line, a criss-cross merge, an orphan root and a missing parent."""
    c = [hexid(f"c{i}") for i in range(150)]
    rows = [commit(REPO, c[0], [], 0)]
    rows += [commit(REPO, c[i], [c[i - 1]], i) for i in range(1, 150)]
    a, b = hexid("a"), hexid("b")
    m1, m2 = hexid("m1"), hexid("m2")
    rows += [
        commit(REPO, a, [c[149]], 200),
        commit(REPO, b, [c[149]], 201),
        commit(REPO, m1, [a, b], 202),
        commit(REPO, m2, [b, a], 203),
    ]
    orphan, child = hexid("orphan"), hexid("orphan-child")
    rows += [commit(REPO, orphan, [hexid("missing")], 300), commit(REPO, child, [orphan], 301)]
    # A fork repeats some commits under its own repository, plus an exact repeated row.
    rows += [commit(FORK, c[i], [c[i - 1]] if i else [], i) for i in range(5)]
    rows += [commit(FORK, c[4], [c[3]], 4)]
    return rows, c, (a, b, m1, m2, orphan, child)


def brute_anc(rows, repo, starts):
    parents = {}
    for r in rows:
        if r[0] == repo:
            parents[r[1]] = r[3]
    seen, todo = set(), [s for s in starts if s in parents]
    while todo:
        x = todo.pop()
        if x in seen:
            continue
        seen.add(x)
        todo.extend(p for p in parents[x] if p in parents)
    return seen


def test_walks_and_bases(spark):
    rows, c, (a, b, m1, m2, orphan, child) = build_history()
    root = write_tables(
        spark,
        {
            "git_commits": rows,
            "tracked_branches": [
                (REPO, "main", c[10], 0),
                (REPO, "other", a, 1),
                (REPO, "side", None, 2),
                (REPO, "gone", None, 3),
                (FORK, "main", c[1], 0),
            ],
            "remote_refs": [(REPO, "main", m1), (REPO, "other", m2), (REPO, "side", child), (FORK, "main", c[4])],
            "commit_queue": [(hexid("lost"), REPO, "NotIndexed"), (c[3], FORK, "Indexed")],
        },
    )
    got = {(r.repo_id, r.commit_id) for r in history.reachable_commits(spark, root).collect()}
    want = {(REPO, x) for x in brute_anc(rows, REPO, [m1, m2, child])} | {(FORK, x) for x in brute_anc(rows, FORK, [c[4]])}
    assert got == want
    per_branch = {(r.name, r.commit_id) for r in history.reachable_commits_per_branch(spark, root).collect() if r.repo_id == REPO}
    assert {x for n, x in per_branch if n == "side"} == {orphan, child}

    bases = {(r.repo_id, r.name, r.base_id) for r in history.merge_bases(spark, root).collect()}
    # main: tip m1 with checkpoint c10 -> c10 itself; other: tip m2 with checkpoint a -> a.
    assert bases == {(REPO, "main", c[10]), (REPO, "other", a), (FORK, "main", c[1])}

    new = {(r.repo_id, r.commit_id) for r in history.new_commits(spark, root).collect()}
    hidden = brute_anc(rows, REPO, [c[10]]) | brute_anc(rows, REPO, [a])
    assert new == {(REPO, x) for x in brute_anc(rows, REPO, [m1, m2, child]) - hidden} | {
        (FORK, x) for x in brute_anc(rows, FORK, [c[4]]) - brute_anc(rows, FORK, [c[1]])
    }


def test_criss_cross_gives_two_bases(spark):
    rows, c, (a, b, m1, m2, _, _) = build_history()
    root = write_tables(
        spark,
        {
            "git_commits": rows,
            "tracked_branches": [(REPO, "x", m2, 0)],
            "remote_refs": [(REPO, "x", m1)],
        },
    )
    bases = {r.base_id for r in history.merge_bases(spark, root).collect()}
    assert bases == {a, b}


def test_abandoned_after_force_push(spark):
    rows, c, _ = build_history()
    lost = [commit(REPO, hexid("lost1"), [c[20]], 500), commit(REPO, hexid("lost2"), [hexid("lost1")], 501)]
    root = write_tables(
        spark,
        {
            "git_commits": rows + lost,
            "tracked_branches": [(REPO, "main", hexid("lost2"), 0)],
            "remote_refs": [(REPO, "main", c[30])],
            "commit_queue": [(hexid("not-a-commit"), REPO, "NotIndexed")],
        },
    )
    got = {r.commit_id for r in history.abandoned_commits(spark, root).collect()}
    assert got == {hexid("lost1"), hexid("lost2")}


def reached(spark, rows, tip):
    from gitloom.operators import graph
    from gitloom.sources.tables import schema

    lines = graph.lay_out(spark.createDataFrame(rows, schema("git_commits")))
    heads = spark.createDataFrame([(REPO, "main", tip)], "repo_id STRING, name STRING, tip_id STRING")
    return lines, {r.commit_id for r in graph.reachable(lines, heads).collect()}


def test_a_merge_heavy_trunk_is_one_line(spark):
    """Each step forks a side branch and merges it; two rounds reach everything."""
    rows, prev = [], None
    for i in range(300):
        side, main = hexid(f"side{i}"), hexid(f"main{i}")
        rows.append(commit(REPO, side, [prev] if prev else [], 2 * i))
        rows.append(commit(REPO, main, [prev, side] if prev else [side], 2 * i + 1))
        prev = main
    lines, got = reached(spark, rows, prev)
    assert got == brute_anc(rows, REPO, [prev])
    trunk = {r.line for r in lines.places.where(lines.places.commit_id.isin([hexid(f"main{i}") for i in range(299)])).collect()}
    assert len(trunk) == 1


def test_ten_thousand_commits_deep(spark):
    ids = [hexid(f"deep{i}") for i in range(10_000)]
    rows = [commit(REPO, ids[i], ids[i - 1 : i], i) for i in range(10_000)]
    assert reached(spark, rows, ids[8_999])[1] == set(ids[:9_000])


def test_random_histories(spark):
    """Walks, merge bases and divergence equal brute force on tangled graphs."""
    rng = random.Random(5)
    rows, branches, refs = [], [], []
    for g in range(6):
        repo, ids = hexid(f"random{g}"), [hexid(f"r{g}-{i}") for i in range(40)]
        for i, cid in enumerate(ids):
            parents = rng.sample(ids[max(0, i - 8) : i], min(i, rng.choice([0, 1, 1, 1, 2, 2, 3])))
            rows.append(commit(repo, cid, parents, i))
        for b in range(5):
            branches.append((repo, f"b{b}", rng.choice(ids), rng.choice([0, 1, 2])))
            refs.append((repo, f"b{b}", rng.choice(ids[20:])))
    root = write_tables(spark, {"git_commits": rows, "tracked_branches": branches, "remote_refs": refs})
    tips = {(repo, name): tip for repo, name, tip in refs}
    bases, ahead_behind = set(), set()
    for repo, name, old, _ in branches:
        common = brute_anc(rows, repo, [tips[repo, name]]) & brute_anc(rows, repo, [old])
        bases |= {(repo, name, c) for c in common if not any(c in brute_anc(rows, repo, [d]) for d in common - {c})}
        main = min((p, n) for r, n, _, p in branches if r == repo)[1]
        own, base = (brute_anc(rows, repo, [tips[repo, n]]) for n in (name, main))
        ahead_behind.add((repo, name, main, len(own - base), len(base - own)))
    assert {tuple(r) for r in history.merge_bases(spark, root).collect()} == bases
    assert {tuple(r) for r in history.branch_divergence(spark, root).collect()} == ahead_behind
    got = {tuple(r) for r in history.reachable_commits_per_branch(spark, root).collect()}
    assert got == {(repo, name, c) for (repo, name), tip in tips.items() for c in brute_anc(rows, repo, [tip])}


def test_a_cycle_is_reported(spark):
    a, b = hexid("loop-a"), hexid("loop-b")
    with pytest.raises(ValueError, match="cycle"):
        reached(spark, [commit(REPO, a, [b]), commit(REPO, b, [a])], a)


def test_an_extended_layout_gives_the_same_ancestors(spark):
    """A history that arrives in parts, its oldest commits last in one repository, against one laid out at once."""
    rng = random.Random(8)
    rows, parts = [], []
    for repo in ("grows", "deepens"):
        ids = []
        for i in range(60):
            parents = rng.sample(ids[-5:], min(len(ids), rng.choice((1, 1, 1, 2)))) if i else []
            ids.append(hexid(f"{repo}{i}"))
            rows.append(commit(repo, ids[-1], parents, i))
            parts.append((i if repo == "grows" else 59 - i) // 15)
    lines = None
    for part in range(4):
        so_far = spark.createDataFrame([r for r, p in zip(rows, parts) if p <= part], schema("git_commits"))
        lines = graph.lay_out(so_far) if lines is None else graph.extend(lines, so_far)
    assert graph.extend(lines, so_far) is lines
    starts = so_far.select("repo_id", "commit_id", F.col("commit_id").alias("start"))
    found = [
        sorted(map(tuple, graph.commits_of(x, graph.ancestors(x, starts, ["start"])).collect()))
        for x in (lines, graph.lay_out(so_far))
    ]
    assert found[0] == found[1]
    # The trunk that grew stayed one line.
    assert lines.places.where("repo_id = 'grows' and place < 0").count() > 0
    # Without its newest commits, the history is laid out anew.
    fewer = so_far.where("epoch_seconds < 50")
    assert graph.extend(lines, fewer).places.count() == fewer.count()
