"""Renamed files: which paths a commit renamed, and the renames in each file's past."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gitloom.checkpoints import cut
from gitloom.functions import is_binary
from gitloom.operators import graph
from gitloom.operators.postings import tally

COMMIT = ["repo_id", "commit_id"]
# Least share of the larger version's pieces that a renamed file keeps.
LEAST_LIKENESS = 0.5
RENAMES = "repo_id string, commit_id string, old_path string, new_path string"


def piece_counts(git_blobs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(blob_id, piece, n, size): the pieces between line feeds of text blobs, with repeats, and their number.

    Pieces are counted where their blob is, and go by digest, which is shorter than most.
    """
    # One character for each byte, so that pieces are equal only if their bytes are.
    text = F.decode("content", "ISO-8859-1")
    blobs = git_blobs.where(~is_binary("content")).join(wanted, "blob_id", "left_semi").dropDuplicates(["blob_id"])
    pieces = blobs.select("blob_id", F.split(text, "\n", -1).alias("pieces"))
    counted = pieces.select("blob_id", F.size("pieces").alias("size"), F.inline(tally(F.col("pieces"))))
    return counted.select("blob_id", F.unhex(F.substring(F.sha2(F.encode("gram", "UTF-8"), 256), 1, 32)).alias("piece"), F.col("tf").alias("n"), "size")


def alike_blobs(moved: DataFrame, pieces: DataFrame) -> DataFrame:
    """(old_id, new_id, likeness): versions that one commit deleted and added and that are alike enough.

    Two versions with half of their pieces in common share one of the rarer half of
    each, so only those are compared in full.
    """
    spread = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("blobs"))
    rarest_first = Window.partitionBy("blob_id").orderBy("blobs", "piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rarer = (
        pieces.join(spread, "piece")
        .withColumn("before", F.sum("n").over(rarest_first) - F.col("n"))
        .where(F.col("before") <= F.floor(F.col("size") * (1 - LEAST_LIKENESS)))
        .select("blob_id", "piece")
    )
    marked = moved.select(*COMMIT, "status", "blob_id").distinct().join(rarer, "blob_id")
    old = marked.where("status = 'Deleted'").select(*COMMIT, "piece", F.col("blob_id").alias("old_id"))
    new = marked.where("status = 'Added'").select(*COMMIT, "piece", F.col("blob_id").alias("new_id"))
    pairs = cut(old.join(new, [*COMMIT, "piece"]).select("old_id", "new_id").distinct())
    both = pairs.join(pieces.toDF("old_id", "piece", "old_n", "old_size"), "old_id").join(
        pieces.toDF("new_id", "piece", "new_n", "new_size"), ["new_id", "piece"]
    )
    likeness = F.sum(F.least("old_n", "new_n")) / F.first(F.greatest("old_size", "new_size"))
    return both.groupBy("old_id", "new_id").agg(likeness.alias("likeness")).where(F.col("likeness") >= LEAST_LIKENESS)


def take_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Go through sorted pairs and take each whose paths are both free; only one commit's paths are remembered."""
    commit, used = None, set()
    for rows in batches:
        taken = []
        for row in rows[["repo_id", "commit_id", "old_path", "new_path"]].itertuples(index=False):
            if row[:2] != commit:
                commit, used = row[:2], set()
            old, new = ("old", row.old_path), ("new", row.new_path)
            free = old not in used and new not in used
            if free:
                used |= {old, new}
            taken.append(free)
        yield rows.loc[taken, ["repo_id", "commit_id", "old_path", "new_path"]]


def commit_renames(changes: DataFrame, git_commits: DataFrame, git_blobs: DataFrame) -> DataFrame:
    """(repo_id, commit_id, old_path, new_path): what commits with exactly one parent renamed.

    Deleted and added paths are paired by likeness, the most alike first, then in the order
    of the old and the new path; each path is used once.  Versions with the same
    pieces are alike in full, so their paths are paired by number and never all with all.
    """
    linear = graph.distinct_commits(git_commits).where(F.size("parent_ids") == 1)
    moved = changes.where("status <> 'Modified'").join(linear, COMMIT, "left_semi")
    both = moved.groupBy(*COMMIT).agg(F.count_distinct("status").alias("kinds")).where("kinds = 2")
    moved = cut(moved.join(both, COMMIT, "left_semi").select(*COMMIT, "path", "status", F.coalesce("old_id", "new_id").alias("blob_id")))
    pieces = cut(piece_counts(git_blobs, moved.select("blob_id").distinct()))

    content = F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("piece", "n")))), 256)
    contents = pieces.groupBy("blob_id").agg(content.alias("content"))
    in_order = Window.partitionBy(*COMMIT, "status", "content").orderBy("path")
    numbered = (
        moved.join(contents, "blob_id", "left")
        .withColumn("content", F.coalesce("content", "blob_id"))
        .withColumn("number", F.row_number().over(in_order))
    )
    sides = [
        numbered.where(F.col("status") == status).select(*COMMIT, "content", "number", F.col("path").alias(name))
        for status, name in (("Deleted", "old_path"), ("Added", "new_path"))
    ]
    same = cut(sides[0].join(sides[1], [*COMMIT, "content", "number"]).select(*COMMIT, "old_path", "new_path"))

    used = same.select(*COMMIT, F.explode(F.array(
        F.struct(F.lit("Deleted").alias("status"), F.col("old_path").alias("path")),
        F.struct(F.lit("Added").alias("status"), F.col("new_path").alias("path")),
    )).alias("u")).select(*COMMIT, "u.*")
    left = cut(moved.join(used, [*COMMIT, "status", "path"], "left_anti"))
    old = left.where("status = 'Deleted'").select(*COMMIT, F.col("path").alias("old_path"), F.col("blob_id").alias("old_id"))
    new = left.where("status = 'Added'").select(*COMMIT, F.col("path").alias("new_path"), F.col("blob_id").alias("new_id"))
    likely = old.join(alike_blobs(left, pieces), "old_id").join(new, [*COMMIT, "new_id"])
    ordered = likely.repartition(*COMMIT).sortWithinPartitions(*COMMIT, F.desc("likeness"), "old_path", "new_path")
    edited = ordered.select(*COMMIT, "old_path", "new_path").mapInPandas(take_in_order, RENAMES)
    return cut(same.unionByName(edited))


def trace_renames(files: DataFrame, changes: DataFrame, renames: DataFrame, git_commits: DataFrame) -> DataFrame:
    """(repo_id, id, commit_id, new_path, old_path, path): every rename in the past of each file.

    ``files`` are (repo_id, id, path, tip_id).  A file is followed through every parent that
    holds its path; where none does, a rename leads on under the older path.  On
    a line of first parents a file is simply there until the commit that added
    it, so a round follows whole stretches of lines, not single commits.  Only
    paths that some commit renamed a file to are followed at all.
    """
    lines = graph.lay_out(git_commits)
    spot = lines.places.select(*COMMIT, "line", "place")
    parent = lines.places.toDF("repo_id", "parent_id", "to_line", "to_place")
    targets = cut(renames.select("repo_id", F.col("new_path").alias("at")).distinct())
    edges = graph.parent_edges(git_commits).select(*COMMIT, "parent_id").distinct()
    edges = edges.join(spot, COMMIT).join(parent, ["repo_id", "parent_id"])
    next_place = (F.col("line") == F.col("to_line")) & (F.col("to_place") == F.col("place") + 1)
    links = cut(edges.where(~next_place))
    added = changes.where("status = 'Added' and parent_id is not null").select(*COMMIT, "parent_id", F.col("path").alias("at"))
    added = cut(added.join(targets, ["repo_id", "at"], "left_semi").distinct())
    starts = cut(added.join(edges.where(next_place), [*COMMIT, "parent_id"]).select("repo_id", "at", "line", F.col("place").alias("start")))
    moves = cut(
        renames.join(edges, COMMIT).select(
            *COMMIT, F.col("new_path").alias("at"), "old_path", "line", F.col("place").alias("moved"), "to_line", "to_place"
        )
    )
    key = ["repo_id", "id", "at", "line"]

    def stretches(entries: DataFrame) -> DataFrame:
        """Entries (key, place) with the place where their stretch of the line ends; the newest of each stretch."""
        entries = entries.join(targets, ["repo_id", "at"], "left_semi").distinct()
        later = entries.join(starts, ["repo_id", "at", "line"], "left").withColumn("start", F.when(F.col("start") >= F.col("place"), F.col("start")))
        ends = later.groupBy(*key, "place").agg(F.coalesce(F.min("start"), F.lit((1 << 63) - 1)).alias("end"))
        return ends.groupBy(*key, "end").agg(F.min("place").alias("place"))

    tips = files.select("repo_id", "id", F.col("path").alias("at"), F.col("tip_id").alias("commit_id"))
    fresh = cut(stretches(tips.join(spot, COMMIT).select(*key, "place")))
    seen, found = fresh, None
    while not fresh.isEmpty():
        met = cut(fresh.join(moves, ["repo_id", "at", "line"]).where("moved between place and end").drop("place", "end"))
        found = met if found is None else found.unionByName(met)
        onward = (
            fresh.withColumnRenamed("place", "from")
            .join(links, ["repo_id", "line"])
            .where(F.col("place").between(F.col("from"), F.col("end")))
            .join(added, [*COMMIT, "parent_id", "at"], "left_anti")
        )
        entries = onward.select("repo_id", "id", "at", F.col("to_line").alias("line"), F.col("to_place").alias("place")).unionByName(
            met.select("repo_id", "id", F.col("old_path").alias("at"), F.col("to_line").alias("line"), F.col("to_place").alias("place"))
        )
        known = seen.withColumnRenamed("place", "known")
        fresh = cut(
            stretches(entries).join(known, [*key, "end"], "left").where("known is null or place < known").drop("known")
        )
        seen = cut(seen.unionByName(fresh).groupBy(*key, "end").agg(F.min("place").alias("place")))
    if found is None:
        found = fresh.join(moves, ["repo_id", "at", "line"])
    rows = found.select("repo_id", "id", "commit_id", F.col("at").alias("new_path"), "old_path").distinct()
    return rows.join(files.select("repo_id", "id", "path"), ["repo_id", "id"])
