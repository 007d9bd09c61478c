"""How files change: which ones change together, and how many lines each commit adds and deletes."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gitloom.checkpoints import cut
from gitloom.functions import is_binary
from gitloom.operators.graph import distinct_commits

# Paths of one commit that a task pairs with the commit's other paths.
PATHS_TO_A_PART = 500
# Lines of the older text that are compared in one pass over the newer one; bounds the memory of a comparison.
LINES_TO_A_PASS = 16_384


def co_changed_files(changes: DataFrame, git_commits: DataFrame, at_least: int = 2) -> DataFrame:
    """Pairs of paths that at least so many commits with exactly one parent changed together.

    Returns (repo_id, path_a, path_b, together, changes_a, changes_b), ``path_a`` first
    in byte order.  A commit that changes very many files would pair them all, so
    pairs are only formed where they can count: each path leaves out its
    ``at_least - 1`` largest commits.  Two paths with enough commits in common still
    meet in the smallest of these, and the commits left out are looked up for such pairs only.
    """
    linear = distinct_commits(git_commits).where(F.size("parent_ids") == 1)
    commit, pair = ["repo_id", "commit_id"], ["repo_id", "path_a", "path_b"]
    changed = changes.join(linear, commit, "left_semi").select(*commit, "path").distinct()
    sizes = changed.groupBy(*commit).agg(F.count(F.lit(1)).alias("size"))
    largest_first = Window.partitionBy("repo_id", "path").orderBy(F.desc("size"), F.desc("commit_id"))
    ranked = cut(changed.join(sizes, commit).select(*commit, "path", F.row_number().over(largest_first).alias("rank")))
    paired, left_out = ranked.where(F.col("rank") >= at_least), ranked.where(F.col("rank") < at_least)

    parts = paired.groupBy(*commit).agg(F.ceil(F.count(F.lit(1)) / PATHS_TO_A_PART).alias("parts"))
    dealt = paired.join(parts, commit)
    one = dealt.select(*commit, F.col("path").alias("path_a"), F.pmod(F.xxhash64("path"), "parts").alias("part"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    other = dealt.select(*commit, F.col("path").alias("path_b"), every.alias("part"))
    met = cut(one.join(other, [*commit, "part"]).where("path_a < path_b").groupBy(*pair).agg(F.count(F.lit(1)).alias("met")))

    def also(mine: str, theirs: str) -> DataFrame:
        """Commits that ``mine`` left out and that changed ``theirs`` too."""
        rows = met.join(left_out.select(*commit, F.col("path").alias(mine)), ["repo_id", mine])
        return rows.join(ranked.select(*commit, F.col("path").alias(theirs)), [*commit, theirs], "left_semi").select(*pair, "commit_id")

    more = also("path_a", "path_b").unionByName(also("path_b", "path_a")).distinct()
    more = more.groupBy(*pair).agg(F.count(F.lit(1)).alias("more"))
    together = F.col("met") + F.coalesce("more", F.lit(0))
    totals = ranked.groupBy("repo_id", "path").agg(F.count(F.lit(1)).alias("changes"))
    return (
        met.join(more, pair, "left")
        .select(*pair, together.alias("together"))
        .where(F.col("together") >= at_least)
        .join(totals.toDF("repo_id", "path_a", "changes_a"), ["repo_id", "path_a"])
        .join(totals.toDF("repo_id", "path_b", "changes_b"), ["repo_id", "path_b"])
        .select(*pair, "together", "changes_a", "changes_b")
    )


def common_lines(old: bytes, new: bytes) -> int:
    """Length of a longest common subsequence of two texts' lines.

    Equal lines at both ends are taken off first.  The rest is compared with one bit
    for each older line: a bit is cleared once its line is part of the
    subsequence, and one addition of whole numbers moves all bits past a newer line.
    """
    a, b = split_lines(old), split_lines(new)
    start, most = 0, min(len(a), len(b))
    while start < most and a[start] == b[start]:
        start += 1
    end = 0
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    found, carried = start + end, bytearray(len(b))
    for part in batched(a, LINES_TO_A_PASS):
        places: dict[bytes, int] = {}
        for i, line in enumerate(part):
            places[line] = places.get(line, 0) | 1 << i
        full = (1 << len(part)) - 1
        free = full
        for j, line in enumerate(b):
            here = free & places.get(line, 0)
            if here or carried[j]:
                moved = free + here + carried[j]
                carried[j] = moved >> len(part)
                free = (moved | (free - here)) & full
        found += len(part) - free.bit_count()
    return found


def split_lines(text: bytes) -> list[bytes]:
    """Lines with their line feeds; what follows the last one is a line if there is something."""
    lines = text.split(b"\n")
    rest = lines.pop()
    return [line + b"\n" for line in lines] + ([rest] if rest else [])


def commit_line_stats(changes: DataFrame, git_blobs: DataFrame) -> DataFrame:
    """Lines that each change added and deleted: (repo_id, commit_id, ord, path, parent_id, status, added, deleted).

    Lines that both versions hold in the same order are neither.  Both numbers are
    null where a version is binary or its content is missing.  Each pair of
    versions is compared once, however many forks and parents it occurs in.
    """
    ids = [F.coalesce(c, F.lit("")).alias(c) for c in ("old_id", "new_id")]
    versions = cut(changes.select(*ids).distinct())
    wanted = versions.select(F.explode(F.array("old_id", "new_id")).alias("blob_id")).distinct()
    texts = git_blobs.where(~is_binary("content")).join(wanted, "blob_id", "left_semi").dropDuplicates(["blob_id"])
    # One character for each byte, so that any content can be counted.
    text = F.decode("content", "ISO-8859-1")
    feeds = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    rest = (F.length(text) > 0) & ~F.endswith(text, F.lit("\n"))
    counts = cut(texts.select("blob_id", (feeds + rest.cast("int")).cast("bigint").alias("lines")))

    old, new = (counts.toDF(f"{side}_id", f"{side}_lines") for side in ("old", "new"))
    none = F.lit(0).cast("bigint")
    added = versions.where("old_id = ''").join(new, "new_id").select("old_id", "new_id", F.col("new_lines").alias("added"), none.alias("deleted"))
    deleted = versions.where("new_id = ''").join(old, "old_id").select("old_id", "new_id", none.alias("added"), F.col("old_lines").alias("deleted"))
    # Plain Python rows come in small batches, so large files never fill a worker's memory.
    common = F.udf(common_lines, "bigint", useArrow=False)
    modified = (
        versions.where("old_id <> '' and new_id <> ''")
        .join(old, "old_id")
        .join(new, "new_id")
        .join(texts.toDF("old_id", "old"), "old_id")
        .join(texts.toDF("new_id", "new"), "new_id")
        .select("old_id", "new_id", "old_lines", "new_lines", common("old", "new").alias("common"))
        .select("old_id", "new_id", (F.col("new_lines") - F.col("common")).alias("added"), (F.col("old_lines") - F.col("common")).alias("deleted"))
    )
    stats = added.unionByName(deleted).unionByName(modified)
    rows = changes.select("repo_id", "commit_id", "ord", "path", "parent_id", "status", *ids)
    return rows.join(stats, ["old_id", "new_id"], "left").drop("old_id", "new_id")
