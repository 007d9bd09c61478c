"""Questions about single lines of the indexed files: who brought them in, and where symbols are.

Lines are the pieces of a text between line feeds, verbatim.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gitloom.checkpoints import cut
from gitloom.functions import decode_text, is_binary
from gitloom.functions.grams import identifiers
from gitloom.operators import graph
from gitloom.operators.documents import blob_texts
from gitloom.operators.postings import tally
from gitloom.operators.sieve import sieved

# What defines an identifier at the start of a line, by the ending of the path.
DEFINITIONS = {
    ".py": r"^[ \t]*(?:def|class)[ \t]+([A-Za-z_][A-Za-z0-9_]*)",
    ".rs": r"^[ \t]*(?:pub )?(?:fn|struct|enum|trait|const)[ \t]+([A-Za-z_][A-Za-z0-9_]*)",
}


def blob_lines(git_blobs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(blob_id, lines): the distinct non-empty lines of each wanted text blob."""
    lines = F.array_distinct(F.split("text", "\n", -1))
    return blob_texts(git_blobs, wanted).select("blob_id", F.array_remove(lines, "").alias("lines"))


def versions(changes: DataFrame) -> DataFrame:
    """(repo_id, commit_id, path, new_id, old_ids): files that a commit holds unlike each of its parents.

    ``changes`` are per-parent changes with ``need``, the number of parents; ``old_ids``
    are the parents' versions, sorted.
    """
    return (
        changes.groupBy("repo_id", "commit_id", "path")
        .agg(
            F.count_distinct("ord").alias("n"),
            F.first("need").alias("need"),
            F.max("new_id").alias("new_id"),
            F.array_sort(F.collect_set("old_id")).alias("old_ids"),
        )
        .where("n = need and new_id is not null")
        .drop("n", "need")
    )


def blame_lines(files: DataFrame, changes: DataFrame, git_commits: DataFrame, git_blobs: DataFrame, heads: DataFrame) -> DataFrame:
    """For each distinct line of each file, the newest commit that brought it in, and its author.

    ``files`` are (repo_id, id, path, branch, object_id), ``changes`` as for ``versions``.
    Only a commit whose version differs from those of all its parents can bring a
    line in.  What it brings in is worked out once for each set of versions, since
    forks and copied files repeat them, and only lines that a file still has go on.
    """
    lines = graph.lay_out(git_commits)
    reach = graph.tip_ancestors(lines, heads, per_branch=True)
    changed = versions(changes.join(files.select("repo_id", "path").distinct(), ["repo_id", "path"], "left_semi"))
    touching = files.withColumnRenamed("branch", "name").join(changed, ["repo_id", "path"])
    touching = cut(graph.among_ancestors(lines, touching, reach, ["name"]))

    ids = touching.select(F.explode(F.concat(F.array("object_id", "new_id"), "old_ids")).alias("blob_id")).distinct()
    held = cut(blob_lines(git_blobs, ids))
    sets = touching.select("object_id", "new_id", "old_ids").distinct()
    before = (
        sets.select("old_ids", F.explode("old_ids").alias("blob_id"))
        .distinct()
        .join(held, "blob_id")
        .groupBy("old_ids")
        .agg(F.flatten(F.collect_list("lines")).alias("before"))
    )
    now = held.select(F.col("blob_id").alias("object_id"), F.col("lines").alias("now"))
    none = F.array().cast("array<string>")
    kept = F.array_except("common", F.coalesce("before", none))
    brought = (
        sets.join(held.withColumnRenamed("blob_id", "new_id"), "new_id")
        .join(now, "object_id")
        .select("object_id", "new_id", "old_ids", F.array_intersect("now", "lines").alias("common"))
        .join(before, "old_ids", "left")
        .select("object_id", "new_id", "old_ids", kept.alias("kept"))
        .where(F.size("kept") > 0)
    )
    people = graph.distinct_commits(git_commits).select("repo_id", "commit_id", "epoch_seconds", "author_name", "author_email")
    newest = F.max_by(F.struct("commit_id", "author_name", "author_email"), F.struct("epoch_seconds", "commit_id"))
    # A file's versions meet with their lines in arrays, so that who and when are not shuffled with every line.
    return (
        touching.join(people, ["repo_id", "commit_id"])
        .join(brought, ["object_id", "new_id", "old_ids"])
        .repartition("repo_id", "id")
        .withColumn("line", F.explode("kept"))
        .groupBy("repo_id", "id", "line")
        .agg(F.first("path").alias("path"), newest.alias("w"))
        .select("repo_id", "id", "line", "path", "w.*")
    )


def _matches(pattern: str, x: Column) -> Column:
    return x["line"].rlike(pattern)


def defining_lines(files: DataFrame) -> DataFrame:
    """(repo_id, id, path, symbol, number): each line that defines a symbol, by its number."""
    line, number = F.col("line.line"), F.col("line.number")
    numbered = F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(x.alias("line"), (i + 1).alias("number")))
    found = []
    for ending, pattern in DEFINITIONS.items():
        defining = F.filter(numbered, partial(_matches, pattern))
        found.append(
            files.where(F.endswith("path", F.lit(ending)))
            .select("repo_id", "id", "path", F.explode(defining).alias("line"))
            .select("repo_id", "id", "path", F.regexp_extract(line, pattern, 1).alias("symbol"), number.cast("int").alias("number"))
        )
    return reduce(DataFrame.unionByName, found)


def symbol_index(files: DataFrame) -> DataFrame:
    """(repo_id, symbol, id, path, defined_at, uses): where each symbol of a repository is defined and used.

    ``files`` are documents (repo_id, id, path, text).  A symbol is an identifier that
    some file of the repository defines; every file that holds it has a row.

    Identifiers are counted where their file is read.  Most are no symbols and stay there;
    the others are shuffled once, by name, and meet all definitions of the repository.
    """
    defined = cut(defining_lines(files))
    symbol = F.xxhash64("repo_id", "symbol")
    held = files.select("repo_id", "id", "path", F.inline(tally(identifiers("text")))).withColumnsRenamed({"gram": "symbol", "tf": "n"})
    held = sieved(held.withColumn("_key", symbol), "_key", defined.select(symbol).distinct()).where("possible")
    places = F.array_sort(F.collect_list("number"))
    return (
        held.drop("_key", "possible").withColumn("number", F.lit(None).cast("int"))
        .unionByName(defined.withColumn("n", F.lit(0).cast("bigint")))
        .repartition("repo_id", "symbol")
        .join(defined.select("repo_id", "symbol").distinct(), ["repo_id", "symbol"], "left_semi")
        .groupBy("repo_id", "symbol", "id", "path")
        .agg(places.alias("defined_at"), F.sum("n").alias("n"))
        .select("repo_id", "symbol", "id", "path", "defined_at", (F.col("n") - F.size("defined_at")).alias("uses"))
    )


def matching_lines(git_blobs: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """(object_id, pattern, line_number, line): lines of text blobs that match a regular expression.

    Patterns are Java's.  Only a line feed ends a line, so ``$`` never matches before a
    carriage return and ``.`` matches one.  Texts are searched where they are read.
    """
    pieces = F.split("text", "\n", -1)
    numbered = F.transform(pieces, lambda x, i: F.struct((i + 1).cast("int").alias("line_number"), x.alias("line")))
    # What follows the last line feed is a line only if there is something.
    whole = F.when(F.col("text").endswith("\n") | (F.col("text") == ""), F.slice(numbered, 1, F.size(pieces) - 1)).otherwise(numbered)
    texts = git_blobs.where(~is_binary("content")).select("blob_id", decode_text("content").alias("text"))
    hits = [
        F.transform(F.filter("lines", partial(_matches, f"(?d){p}")), partial(_named, p)) for p in dict.fromkeys(patterns)
    ]
    return (
        texts.select(F.col("blob_id").alias("object_id"), whole.alias("lines"))
        .select("object_id", F.explode(F.concat(*hits)).alias("hit"))
        .select("object_id", "hit.*")
        .distinct()
    )


def _named(pattern: str, x: Column) -> Column:
    return F.struct(F.lit(pattern).alias("pattern"), x["line_number"].alias("line_number"), x["line"].alias("line"))
