"""Renames in the past of files, against a walk from commit to commit."""

from __future__ import annotations

import random
from collections import Counter

from builders import commit, hexid, write_tables
from gitloom.plans import history


def likeness(old: str, new: str) -> float:
    if old == new:
        return 1.0
    if "\0" in old + new:
        return 0.0
    a, b = Counter(old.split("\n")), Counter(new.split("\n"))
    return (a & b).total() / max(a.total(), b.total())


def renamed(old: dict[str, str], new: dict[str, str]) -> dict[str, str]:
    """Old path by new path."""
    pairs = [(-likeness(old[a], new[b]), a, b) for a in old.keys() - new for b in new.keys() - old]
    taken: dict[str, str] = {}
    for less, a, b in sorted(p for p in pairs if p[0] <= -0.5):
        if a not in taken.values() and b not in taken:
            taken[b] = a
    return taken


def walk(parents, files, tip, path) -> set[tuple[str, str, str]]:
    found, seen, stack = set(), set(), [(tip, path)]
    while stack:
        c, p = step = stack.pop()
        if step in seen:
            continue
        seen.add(step)
        above = [x for x in parents[c] if x in parents]
        holding = [x for x in above if p in files[x]]
        stack += [(x, p) for x in holding]
        if not holding and len(parents[c]) == 1 and above and (old := renamed(files[above[0]], files[c]).get(p)):
            found.add((c, p, old))
            stack.append((above[0], old))
    return found


def made_up_history(seed: int):
    """Commits that keep moving and editing a few files between few paths, with merges."""
    rng = random.Random(seed)
    paths = [f"{c}.txt" for c in "abcdefé"]
    parents, files = {}, {}
    for i in range(45):
        name, earlier = f"c{seed}-{i}", list(parents)
        parents[name] = rng.sample(earlier[-5:], min(len(earlier), rng.choice((1, 1, 1, 1, 2)))) if i else []
        if i % 19 == 7:
            parents[name] = [f"missing{i}"]
        now = dict(files.get(parents[name][0], {})) if i else {}
        for _ in range(rng.choice((0, 1, 1, 2, 3))):
            if now and rng.random() < 0.7:
                text = now.pop(rng.choice(sorted(now)))
                pieces = text.split("\n")
                if rng.random() < 0.6:
                    pieces[rng.randrange(len(pieces))] = rng.choice("xyz")
                rng.shuffle(pieces)
                now[rng.choice(paths)] = "\n".join(pieces)
            else:
                text = "\n".join(rng.choices(["one", "two", "three", "", "}"], k=rng.randrange(1, 6)))
                now[rng.choice(paths)] = text + "\0" * (rng.random() < 0.1)
        files[name] = now
    return parents, files


def test_renames_equal_a_walk_over_all_commits(spark):
    tables = {"git_commits": [], "git_trees": [], "tracked_branches": [], "remote_refs": []}
    blobs, expected = {}, set()
    for seed in range(8):
        repo = hexid(f"repo{seed}")
        parents, files = made_up_history(seed)
        for i, (name, above) in enumerate(parents.items()):
            tree = hexid(f"tree {sorted(files[name].items())}")
            tables["git_commits"].append(commit(repo, hexid(name), [hexid(p) for p in above], i, tree))
            for path, text in files[name].items():
                blobs[hexid("text " + text)] = bytearray(text.encode())
                tables["git_trees"].append((repo, tree, bytearray(path.encode()), "blob", hexid("text " + text), "100644"))
        tip = list(parents)[-1]
        tables["tracked_branches"].append((repo, "main", None, 0))
        tables["remote_refs"].append((repo, "main", hexid(tip)))
        for path, text in files[tip].items():
            if "\0" not in text:
                expected |= {(repo, path, hexid(c), new, old) for c, new, old in walk(parents, files, tip, path)}
    root = write_tables(spark, tables | {"git_blobs": list(blobs.items())})
    found = history.trace_renames(spark, root).select("repo_id", "path", "commit_id", "new_path", "old_path").collect()
    assert len(expected) > 20
    assert sorted(map(tuple, found)) == sorted(expected)
