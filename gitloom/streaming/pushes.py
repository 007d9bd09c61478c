"""What each push brought: commits that reached the remote with it, and watched strings.

Both jobs follow the update stream and answer as one batch job over all updates
would, whatever order updates arrive in.  They only ever add files to
their state folder, and what they add can be added twice without harm, so a
batch that is run again after a crash changes nothing:

* ``commit_arrivals`` keeps, for each batch, the commits that it brought earlier than
  any batch before; the earliest push of each commit is its arrival.
* ``watch_strings`` keeps the updates and, for each pair of trees that follow one
  another on a branch, the strings that came with the second.  A late update
  makes new pairs; those it parts are no longer asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gitloom.checkpoints import cut, work_dir
from gitloom.operators import graph, trees
from gitloom.operators.search import texts_with
from gitloom.sources.tables import SCHEMAS, Tables
from gitloom.streaming.sync import update_stream

DEFAULT_WATCHED = ("MAX_QUEUE", "café", "log::debug!")

ARRIVALS = "repo_id STRING, commit_id STRING, first STRUCT<pushed_at: TIMESTAMP, update_id: BIGINT, branch: STRING>"
TREE_PAIRS = "repo_id STRING, old_root STRING, new_root STRING"
WATCHED = f"{TREE_PAIRS}, path STRING, query STRING"


def kept(spark: SparkSession, state_root: str, name: str, columns: str) -> DataFrame:
    """All rows added so far to a table of the state folder."""
    return spark.read.schema(columns).parquet(f"{state_root}/{name}")


def keep(rows: DataFrame, state_root: str, name: str) -> None:
    """Add rows to a table of the state folder."""
    rows.write.mode("append").parquet(f"{state_root}/{name}")


def follow(spark: SparkSession, root: str, state_root: str, apply: Callable[[DataFrame], None]) -> None:
    """Give ``apply`` every update that hasn't been read yet, in batches, and stop at the end."""
    writer = update_stream(spark, root).writeStream.foreachBatch(lambda batch, _: apply(batch))
    writer.option("checkpointLocation", f"{state_root}/stream-checkpoint").trigger(availableNow=True).start().awaitTermination()


def first_pushes(lines: graph.Lines, updates: DataFrame) -> DataFrame:
    """(repo_id, commit_id, first): the earliest of the updates that bring each commit.

    A push brings everything behind its commit.  On a line of first parents that
    means all later places, so a commit's first push is the least one that
    enters its line at or before its place.  Links carry first pushes from line to
    line until none gets earlier.
    """
    push = F.struct("pushed_at", "update_id", "branch").alias("first")
    entries = cut(
        updates.join(lines.places, ["repo_id", "commit_id"])
        .groupBy("repo_id", "line", "place")
        .agg(F.min(push).alias("first"))
    )
    on_line = Window.partitionBy("repo_id", "line").orderBy("place")
    before = on_line.rangeBetween(Window.unboundedPreceding, -1)
    behind = on_line.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def reached(places: DataFrame, entries: DataFrame) -> DataFrame:
        """``places`` with the first push that enters their line at or before them."""
        names = [c for c in places.columns if c not in ("repo_id", "line", "place")]
        marked = places.select("repo_id", "line", "place", F.struct(*names).alias("at"))
        both = marked.unionByName(entries, allowMissingColumns=True).withColumn("first", F.min("first").over(behind))
        return both.where("at is not null and first is not null").select("repo_id", "line", "place", "at.*", "first")

    fresh = entries
    while not fresh.isEmpty():
        # Only lines that a push has newly entered can pass on an earlier one.
        open_links = lines.links.join(fresh.select("repo_id", "line").distinct(), ["repo_id", "line"], "left_semi")
        found = (
            reached(open_links, fresh)
            .groupBy("repo_id", F.col("to_line").alias("line"), F.col("to_place").alias("place"))
            .agg(F.min("first").alias("first"))
        )
        known = entries.select("repo_id", "line", "place", F.lit(True).alias("old"), "first")
        steps = known.unionByName(found.withColumn("old", F.lit(False)))
        # An entry matters only if no push as early enters the line before its place.
        steps = cut(
            steps.withColumn("least", F.min("first").over(behind))
            .withColumn("above", F.min("first").over(before))
            .where((F.col("first") == F.col("least")) & (F.col("above").isNull() | (F.col("first") < F.col("above"))))
            .groupBy("repo_id", "line", "place", "first")
            .agg(F.max("old").alias("old"))
        )
        entries, fresh = steps.drop("old"), steps.where("not old").drop("old")
    return reached(lines.places, entries).select("repo_id", "commit_id", "first")


def commit_arrivals(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """When and by which push each commit first reached the remote, and how long it had waited.

    Returns (repo_id, commit_id, update_id, branch, pushed_at, wait_seconds).  Running it
    again with the same ``state_root`` reads only new updates.
    """
    state_root = (state_root or work_dir(spark, "arrivals")).rstrip("/")
    commits = Tables(spark, root).git_commits
    key = ["repo_id", "commit_id"]
    keep(spark.createDataFrame([], ARRIVALS), state_root, "arrivals")

    def apply(batch: DataFrame) -> None:
        brought = first_pushes(graph.lay_out(commits), batch)
        known = kept(spark, state_root, "arrivals", ARRIVALS).groupBy(*key).agg(F.min("first").alias("known"))
        earlier = brought.join(known, key, "left").where(F.col("known").isNull() | (F.col("first") < F.col("known")))
        keep(cut(earlier.select(*key, "first")), state_root, "arrivals")

    follow(spark, root, state_root, apply)
    times = graph.distinct_commits(commits).select(*key, "epoch_seconds")
    arrived = kept(spark, state_root, "arrivals", ARRIVALS).groupBy(*key).agg(F.min("first").alias("first"))
    waited = F.floor(F.unix_micros("first.pushed_at") / F.lit(1_000_000)).cast("bigint") - F.col("epoch_seconds")
    return arrived.join(times, key).select(
        *key, "first.update_id", "first.branch", "first.pushed_at", waited.alias("wait_seconds")
    )


def tree_steps(updates: DataFrame, git_commits: DataFrame) -> DataFrame:
    """Each update with its tree and that of the update before it on its branch (``EMPTY_TREE`` for the first)."""
    placed = updates.dropDuplicates(["update_id"]).join(trees.commit_trees(git_commits), ["repo_id", "commit_id"])
    in_order = Window.partitionBy("repo_id", "branch").orderBy("seq", "update_id")
    before = F.lag("tree_id", 1, trees.EMPTY_TREE).over(in_order)
    return placed.select("update_id", "repo_id", "branch", "commit_id", before.alias("old_root"), F.col("tree_id").alias("new_root"))


def strings_brought(pairs: DataFrame, git_trees: DataFrame, git_blobs: DataFrame, strings: Sequence[str]) -> DataFrame:
    """Paths whose text holds a string in the new tree of a pair, and didn't in the old one."""
    changes = trees.diff_tree_pairs(pairs, trees.tree_entries(git_trees)).where("new_id is not null")
    found = cut(texts_with(git_blobs, strings))
    hits = changes.join(found.toDF("new_id", "query"), "new_id")
    # A file that is new has no older text; left in the join, such rows would meet in a few tasks.
    edited = hits.where("old_id is not null").join(found.toDF("old_id", "query"), ["old_id", "query"], "left_anti")
    brought = hits.where("old_id is null").unionByName(edited)
    return brought.select("repo_id", "old_root", "new_root", "path", "query")


def watch_strings(
    spark: SparkSession, root: str, strings: Sequence[str] = DEFAULT_WATCHED, state_root: str | None = None
) -> DataFrame:
    """Each push that brought a watched string into a file of a tracked branch.

    Returns (query, update_id, path, repo_id, branch, commit_id).  A file counts if it held
    no such string after the branch's update before; a branch's first update counts
    with all its files.  Running it again with the same ``state_root`` and
    strings reads only new updates.
    """
    state_root = (state_root or work_dir(spark, "watched")).rstrip("/")
    t = Tables(spark, root)
    tracked = t.tracked_branches.select("repo_id", F.col("name").alias("branch")).distinct()
    empty = {"updates": SCHEMAS["ref_updates"], "compared": TREE_PAIRS, "hits": WATCHED}
    for name, columns in empty.items():
        keep(spark.createDataFrame([], columns), state_root, name)

    def steps() -> DataFrame:
        return tree_steps(kept(spark, state_root, "updates", SCHEMAS["ref_updates"]), t.git_commits)

    def apply(batch: DataFrame) -> None:
        keep(batch.join(tracked, ["repo_id", "branch"], "left_semi"), state_root, "updates")
        pair = ["repo_id", "old_root", "new_root"]
        pairs = cut(steps().select(*pair).distinct().join(kept(spark, state_root, "compared", TREE_PAIRS), pair, "left_anti"))
        keep(strings_brought(pairs, t.git_trees, t.git_blobs, strings), state_root, "hits")
        # Written last: pairs without it are compared again.
        keep(pairs, state_root, "compared")

    follow(spark, root, state_root, apply)
    hits = kept(spark, state_root, "hits", WATCHED).distinct()
    return steps().join(hits, ["repo_id", "old_root", "new_root"]).select(
        "query", "update_id", "path", "repo_id", "branch", "commit_id"
    )
