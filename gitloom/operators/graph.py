"""Commit graph: parent links, ancestor sets, merge bases, new and abandoned commits.

``anc(X)`` is X together with all its ancestors through ``parent_ids`` inside one
repository.  A parent id that is missing from ``git_commits`` ends the walk.

Histories can be very deep, so nothing here steps from commit to parent.
``lay_out`` first puts every commit on a *line*: a run of first parents, from
its newest commit (place 0) back in time.  A commit's ancestors on its own
line are simply all later places, so an ancestor set is one row per line it
touches: ``(line, place)``, meaning "this line from that place on".  Only links
between lines have to be followed, and one round follows all of them at once:
the rounds grow with how deeply branches are nested in branches, not with
the length of the history or the number of merges.

A layout can be kept and extended by the commits that have come since (``extend``).

Sets in this form are intersected, subtracted and counted by comparing places;
they are turned into commits only where commits are the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gitloom.checkpoints import cut


@dataclass
class Lines:
    """A history laid out in lines."""

    places: DataFrame  # repo_id, commit_id, line, place: one row per commit
    links: DataFrame  # repo_id, line, place, to_line, to_place: parent links between lines


def distinct_commits(git_commits: DataFrame) -> DataFrame:
    """One row per (repo_id, commit_id); repeated rows are exact copies."""
    return git_commits.dropDuplicates(["repo_id", "commit_id"])


def parent_edges(git_commits: DataFrame) -> DataFrame:
    """(repo_id, commit_id, ord, parent_id) for every parent link; roots give none."""
    return distinct_commits(git_commits).select(
        "repo_id", "commit_id", F.posexplode("parent_ids").alias("ord", "parent_id")
    ).select("repo_id", "commit_id", F.col("ord").cast("int").alias("ord"), "parent_id")


def commit_nodes(git_commits: DataFrame) -> DataFrame:
    return git_commits.select("repo_id", "commit_id").distinct()


def extend(known: Lines, git_commits: DataFrame) -> Lines:
    """The layout of ``git_commits``, given that of an earlier state of the history.

    Only commits that ``known`` lacks are laid out.  Where the first parent of a new
    line is the newest commit of a known line, the known line grows upwards (its
    places go below 0), so a branch stays one line however often it is
    extended.  If a known commit is gone from the history, all is laid out anew.
    """
    if known.places.isEmpty():
        return lay_out(git_commits)
    key = ["repo_id", "commit_id"]
    nodes = commit_nodes(git_commits)
    if not known.places.join(nodes, key, "left_anti").isEmpty():
        return lay_out(git_commits)
    new = cut(nodes.join(known.places, key, "left_anti"))
    if new.isEmpty():
        return known
    fresh = lay_out(git_commits.join(new, key, "left_semi")).places
    edges = parent_edges(git_commits)
    tops = known.places.groupBy("repo_id", F.col("line").alias("below")).agg(F.min("place").alias("top"))
    ends = fresh.groupBy("repo_id", "line").agg(F.max_by("commit_id", "place").alias("commit_id"), F.max("place").alias("end"))
    onto = known.places.select("repo_id", F.col("commit_id").alias("parent_id"), F.col("line").alias("below"), F.col("place").alias("top"))
    # Of several new lines on one known line, the longest goes on from it.
    grown = (
        ends.join(edges.where("ord = 0"), key)
        .join(onto, ["repo_id", "parent_id"])
        .join(tops, ["repo_id", "below", "top"])
        .groupBy("repo_id", "below", "top")
        .agg(F.max(F.struct("end", "line")).alias("w"))
        .select("repo_id", "w.line", "below", (F.col("top") - 1 - F.col("w.end")).alias("shift"))
    )
    fresh = cut(
        fresh.join(grown, ["repo_id", "line"], "left").select(
            *key, F.coalesce("below", "line").alias("line"), (F.col("place") + F.coalesce("shift", F.lit(0))).alias("place")
        )
    )
    places = known.places.unionByName(fresh)
    # New links start at new commits, or lead from known ones to parents that were missing before.
    parents = new.withColumnRenamed("commit_id", "parent_id")
    touched = edges.join(new, key, "left_semi").unionByName(
        edges.join(parents, ["repo_id", "parent_id"], "left_semi").join(new, key, "left_anti")
    )
    return Lines(places, known.links.unionByName(cut(links_between(touched, places))))


def links_between(edges: DataFrame, places: DataFrame) -> DataFrame:
    """Parent links that lead from one line to another."""
    to = places.select(
        "repo_id", F.col("commit_id").alias("parent_id"), F.col("line").alias("to_line"), F.col("place").alias("to_place")
    )
    return (
        edges.join(places, ["repo_id", "commit_id"])
        .join(to, ["repo_id", "parent_id"])
        .where("line <> to_line")
        .select("repo_id", "line", "place", "to_line", "to_place")
    )


def lay_out(git_commits: DataFrame) -> Lines:
    """Put every commit on a line of first parents.

    First parents form a forest.  Where several children share a first parent,
    the line goes on from the child with the longest run of descendants (ties:
    the greater newest commit id), so a trunk stays one line however many
    branches leave it.  Each commit learns its farthest descendant by doubling:
    after round k it knows those within 2^k steps, so a history of a million
    commits takes twenty rounds.  That descendant names the line and its
    distance is the place.  Raises ValueError if first parents form a cycle.
    """
    # Every round shuffles all commits, so they go by number; the numbers are in the order of the ids.
    nodes = cut(commit_nodes(git_commits).orderBy("commit_id", "repo_id").withColumn("node", F.monotonically_increasing_id()))
    present = cut(
        parent_edges(git_commits)
        .join(nodes, ["repo_id", "commit_id"])
        .join(nodes.toDF("repo_id", "parent_id", "up"), ["repo_id", "parent_id"])
        .select("node", "ord", "up")
    )
    first = present.where("ord = 0").select("node", "up")
    state = cut(
        nodes.select("node").join(first, "node", "left").withColumn(
            "newest", F.struct(F.lit(0).cast("bigint").alias("place"), F.col("node").alias("line"))
        )
    )
    step, commits = 1, state.count()
    while not (climbing := state.where("up is not null")).isEmpty():
        if step > commits:
            raise ValueError("first parents form a cycle")
        farther = F.struct((F.col("newest.place") + step).alias("place"), F.col("newest.line").alias("line"))
        below = climbing.groupBy(F.col("up").alias("node")).agg(F.max(farther).alias("farther"))
        above = state.select(F.col("node").alias("up"), F.col("up").alias("higher"))
        # Commits that have reached a root stay out of the join, where their nulls would meet in one task.
        climbed = climbing.join(above, "up").select("node", F.col("higher").alias("up"), "newest")
        state = cut(
            climbed.unionByName(state.where("up is null"))
            .join(below, "node", "left")
            .select("node", "up", F.greatest("newest", F.coalesce("farther", "newest")).alias("newest"))
        )
        step *= 2
    found = state.select("node", F.col("newest.line").alias("at"), "newest.place")
    between = (
        present.join(found, "node")
        .join(found.toDF("up", "to", "to_place"), "up")
        .where("at <> to")
        .select("at", "place", "to", "to_place")
    )
    # A line is named after its newest commit.
    names = nodes.select(F.col("node").alias("at"), F.col("commit_id").alias("line"))
    links = between.join(nodes.toDF("repo_id", "line", "at"), "at").join(names.toDF("to", "to_line"), "to")
    return Lines(
        cut(found.join(nodes, "node").join(names, "at").select("repo_id", "commit_id", "line", "place")),
        cut(links.select("repo_id", "line", "place", "to_line", "to_place")),
    )


def ancestors(lines: Lines, starts: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """anc(starts) per label group, as (repo_id, *labels, line, place).

    ``starts`` has ``repo_id``, ``commit_id`` and the ``labels`` columns; commits
    that are not in the repository are left out.  Each label group (for
    example a branch) gets its own set.
    """
    keys = ["repo_id", *labels, "line"]
    seen = cut(
        starts.join(lines.places, ["repo_id", "commit_id"])
        .groupBy(*keys)
        .agg(F.min("place").alias("place"))
        .withColumn("before", F.lit(None).cast("bigint"))
        .withColumn("fresh", F.lit(True))
    )
    while not (fresh := seen.where("fresh")).isEmpty():
        # Only the part of a line that the last round added can lead anywhere new.
        found = (
            fresh.alias("f")
            .join(lines.links.alias("l"), ["repo_id", "line"])
            .where("l.place >= f.place and (f.before is null or l.place < f.before)")
            .groupBy("repo_id", *labels, F.col("to_line").alias("line"))
            .agg(F.min("to_place").alias("found"))
        )
        seen = cut(
            seen.select(*keys, F.col("place").alias("before"))
            .join(found, keys, "full_outer")
            .select(
                *keys,
                F.least("before", "found").alias("place"),
                "before",
                F.expr("found is not null and (before is null or found < before)").alias("fresh"),
            )
        )
    return seen.select(*keys, "place")


def minus(left: DataFrame, right: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """``left`` without ``right``: (…, line, place, end), each line from ``place`` up to before ``end``.

    A null ``end`` means to the end of the line.
    """
    keys = ["repo_id", *labels, "line"]
    return left.join(right.withColumnRenamed("place", "end"), keys, "left").where("end is null or place < end")


def commits_of(lines: Lines, sets: DataFrame) -> DataFrame:
    """The commits of ancestor sets, or of what ``minus`` left of them, with the sets' labels."""
    labels = [c for c in sets.columns if c not in ("repo_id", "line", "place", "end")]
    inside = F.col("c.place") >= F.col("s.place")
    if "end" in sets.columns:
        inside &= F.col("s.end").isNull() | (F.col("c.place") < F.col("s.end"))
    return (
        lines.places.alias("c").join(sets.alias("s"), ["repo_id", "line"]).where(inside).select("repo_id", *labels, "commit_id")
    )


def among_ancestors(lines: Lines, rows: DataFrame, sets: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """The ``rows`` whose ``commit_id`` lies in the ancestor set of their labels."""
    bounds = sets.withColumnRenamed("place", "_from").withColumnRenamed("line", "_line")
    placed = lines.places.select("repo_id", "commit_id", F.col("line").alias("_line"), F.col("place").alias("_place"))
    return (
        rows.join(placed, ["repo_id", "commit_id"])
        .join(bounds, ["repo_id", *labels, "_line"])
        .where("_place >= _from")
        .drop("_line", "_place", "_from")
    )


def branch_heads(tracked_branches: DataFrame, remote_refs: DataFrame) -> DataFrame:
    """(repo_id, name, tip_id) for each distinct tracked branch that has a remote tip."""
    names = tracked_branches.select("repo_id", "name").distinct()
    tips = remote_refs.select("repo_id", F.col("branch").alias("name"), F.col("commit_id").alias("tip_id")).distinct()
    return names.join(tips, ["repo_id", "name"])


def tip_ancestors(lines: Lines, heads: DataFrame, per_branch: bool = False) -> DataFrame:
    """anc(tips) as an ancestor set per repository, or per branch with ``per_branch``."""
    starts = heads.select("repo_id", "name", F.col("tip_id").alias("commit_id"))
    return ancestors(lines, starts, ["name"]) if per_branch else ancestors(lines, starts)


def reachable(lines: Lines, heads: DataFrame, per_branch: bool = False) -> DataFrame:
    """The commits of anc(tips), once per repository, or once per branch with ``per_branch``."""
    return commits_of(lines, tip_ancestors(lines, heads, per_branch))


def stored_checkpoints(tracked_branches: DataFrame) -> DataFrame:
    """(repo_id, name, checkpoint_id) for every checkpoint stored with a branch."""
    return (
        tracked_branches.where(F.col("indexed_commit_id").isNotNull())
        .select("repo_id", "name", F.col("indexed_commit_id").alias("checkpoint_id"))
        .distinct()
    )


def common_ancestors(lines: Lines, tracked_branches: DataFrame, heads: DataFrame) -> DataFrame:
    """anc(tip) ∩ anc(checkpoint) as a set per (repo_id, name, checkpoint_id)."""
    pairs = heads.join(stored_checkpoints(tracked_branches), ["repo_id", "name"])
    # Branches often share tips and checkpoints; each commit's set is built once.
    ends = pairs.select("repo_id", F.explode(F.array("tip_id", "checkpoint_id")).alias("commit_id")).distinct()
    sets = ancestors(lines, ends.withColumn("start", F.col("commit_id")), ["start"])
    tips = sets.select("repo_id", F.col("start").alias("tip_id"), "line", F.col("place").alias("tip_place"))
    olds = sets.select("repo_id", F.col("start").alias("checkpoint_id"), "line", F.col("place").alias("old_place"))
    return (
        pairs.join(tips, ["repo_id", "tip_id"])
        .join(olds, ["repo_id", "checkpoint_id", "line"])
        .select("repo_id", "name", "checkpoint_id", "line", F.greatest("tip_place", "old_place").alias("place"))
    )


def merge_bases(tracked_branches, remote_refs, git_commits) -> DataFrame:
    """All best common ancestors of each tracked branch's tip and checkpoint.

    On each line only the newest common ancestor can be one; it is unless
    a common ancestor on another line has it as a parent.
    """
    lines = lay_out(git_commits)
    common = common_ancestors(lines, tracked_branches, branch_heads(tracked_branches, remote_refs))
    keys = ["repo_id", "name", "checkpoint_id"]
    covered = (
        common.alias("s")
        .join(lines.links.alias("l"), ["repo_id", "line"])
        .where("l.place >= s.place")
        .select(*keys, F.col("to_line").alias("line"), F.col("to_place").alias("place"))
    )
    best = common.join(covered, [*keys, "line", "place"], "left_anti")
    return (
        best.join(lines.places, ["repo_id", "line", "place"]).select("repo_id", "name", F.col("commit_id").alias("base_id")).distinct()
    )


def new_commits_from(lines: Lines, tracked_branches, heads) -> DataFrame:
    """anc(all tips) minus anc(all merge bases), per repository.

    The ancestors of a branch's merge bases are its common ancestors.
    """
    common = common_ancestors(lines, tracked_branches, heads)
    hidden = common.groupBy("repo_id", "line").agg(F.min("place").alias("place"))
    return commits_of(lines, minus(tip_ancestors(lines, heads), hidden))


def new_commits(tracked_branches, remote_refs, git_commits) -> DataFrame:
    return new_commits_from(lay_out(git_commits), tracked_branches, branch_heads(tracked_branches, remote_refs))


def abandoned_commits(tracked_branches, remote_refs, git_commits, commit_queue, lines: Lines | None = None) -> DataFrame:
    """anc(checkpoints ∪ queued commits) minus anc(all tips), per repository.

    ``lines`` is the layout of ``git_commits``, if there is one already.
    """
    lines = lines or lay_out(git_commits)
    starts = (
        stored_checkpoints(tracked_branches)
        .select("repo_id", F.col("checkpoint_id").alias("commit_id"))
        .unionByName(commit_queue.select("repo_id", F.col("id").alias("commit_id")))
        .distinct()
    )
    live = tip_ancestors(lines, branch_heads(tracked_branches, remote_refs))
    return commits_of(lines, minus(ancestors(lines, starts), live))


def branch_divergence(tracked_branches, remote_refs, git_commits) -> DataFrame:
    """(repo_id, name, base, ahead, behind): commits each branch and its repository's main branch lack of each other.

    The main branch is the one with the lowest priority, then the first name,
    among those whose tip exists.  Counts come from the places where the two
    sets start on each line; no commit is listed.
    """
    lines = lay_out(git_commits)
    tips = branch_heads(tracked_branches, remote_refs).join(
        lines.places.select("repo_id", F.col("commit_id").alias("tip_id")), ["repo_id", "tip_id"], "left_semi"
    )
    ranked = tips.join(tracked_branches.groupBy("repo_id", "name").agg(F.min("priority").alias("priority")), ["repo_id", "name"])
    # A missing priority comes last.
    order = F.struct(F.col("priority").isNull().alias("none"), "priority", "name")
    mains = ranked.groupBy("repo_id").agg(F.min_by("name", order).alias("base"))
    sets = tip_ancestors(lines, tips, per_branch=True)
    own = sets.join(mains, "repo_id").withColumnRenamed("place", "own")
    main = mains.join(sets.withColumnRenamed("name", "base"), ["repo_id", "base"]).withColumnRenamed("place", "main")
    every = tips.select("repo_id", "name").join(main, "repo_id")
    lengths = lines.places.groupBy("repo_id", "line").agg((F.max("place") + 1).alias("length"))
    starts = every.join(own, ["repo_id", "name", "base", "line"], "full_outer").join(lengths, ["repo_id", "line"])
    own_from, main_from = F.coalesce("own", "length"), F.coalesce("main", "length")
    return starts.groupBy("repo_id", "name", "base").agg(
        F.sum(F.greatest(main_from - own_from, F.lit(0))).cast("bigint").alias("ahead"),
        F.sum(F.greatest(own_from - main_from, F.lit(0))).cast("bigint").alias("behind"),
    )


def connected(edges: DataFrame) -> DataFrame:
    """(node, first): for each node of ``edges`` (a, b) the smallest node that it is connected with.

    Each round takes the smallest name among the neighbours and then that name's own,
    so the rounds grow with the logarithm of the longest way.
    """
    both = cut(edges.select("a", "b").union(edges.select("b", "a")).distinct().toDF("node", "near"))
    names = cut(both.groupBy("node").agg(F.least("node", F.min("near")).alias("first")))
    while True:
        near = both.join(names.toDF("near", "other"), "near").groupBy("node").agg(F.min("other").alias("other"))
        lower = names.join(near, "node").select("node", F.col("first").alias("was"), F.least("first", "other").alias("at"))
        after = cut(lower.join(names.toDF("at", "next"), "at").select("node", "was", F.least("at", "next").alias("first")))
        names = after.select("node", "first")
        if after.where("first <> was").isEmpty():
            return names


def repository_families(git_commits: DataFrame) -> DataFrame:
    """(repo_id, family_id, repositories, commits, own_commits): repositories connected by common commits.

    Each commit ties its repositories to the first of them, so a commit that thousands of
    forks hold gives thousands of links and not their pairs.
    """
    nodes = commit_nodes(git_commits)
    holders = nodes.groupBy("commit_id").agg(F.min("repo_id").alias("head"), F.count(F.lit(1)).alias("n"))
    held = nodes.join(holders, "commit_id")
    sizes = cut(
        held.groupBy("repo_id", "head").agg(F.count(F.lit(1)).alias("commits"), F.count_if(F.col("n") == 1).alias("own_commits"))
    )
    names = connected(sizes.select(F.col("repo_id").alias("a"), F.col("head").alias("b"))).toDF("repo_id", "family_id")
    members = names.groupBy("family_id").agg(F.count(F.lit(1)).alias("repositories"))
    counts = sizes.groupBy("repo_id").agg(F.sum("commits").alias("commits"), F.sum("own_commits").alias("own_commits"))
    return counts.join(names, "repo_id").join(members, "family_id").select(
        "repo_id", "family_id", "repositories", "commits", "own_commits"
    )
