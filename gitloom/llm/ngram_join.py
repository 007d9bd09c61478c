"""Documents that share nearly all word n-grams, joined through prefix trees.

A document is the set of its distinct word shingles; two sets are linked when their
Jaccard similarity reaches a percentage. The join is exact:

1. Equal sets are one node, so exact copies cost one row however many there are.
2. Linked sets share many of their smallest hashes: among the first fifth or so of a
   set, about half must occur in other sets. Nodes that fail this have no link.
3. The shingles of the rest get one global order, the most frequent first. In reverse
   order, linked sets share one of their first few shingles; nodes connected by
   such shingles form a family, and links never leave a family.
4. A family's ordered sets are stored in a prefix tree, and all its sets walk the tree
   together: what a set has in common with a branch is counted once for all sets
   below it, and a set leaves a branch as soon as the lengths that remain cannot
   make it similar enough, or when it is connected with everything there already.
5. Large families are cut into blocks. All blocks meet the first one, which holds the
   best connected set; then only sets that are still apart meet the other blocks.

Only links that connect something new are written, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.llm.near_dedup import components, shingle_hashes
from gitloom.llm.shared import saved, table

#: A block holds so many sets and shingles at most, but one set at least.
SETS, SHINGLES = 256, 200_000


def least_shared(size: int, percent: int) -> int:
    """How many shingles of a set of ``size`` any linked set holds, at least."""
    return -(-percent * size // 100)


def sampled(size: int, percent: int) -> int:
    """How many of its smallest hashes a set shows of itself."""
    return size - least_shared(size, percent) + spare(size, percent)


def spare(size: int, percent: int) -> int:
    """How many shown hashes two linked sets share, at least, if the smaller has ``size`` shingles."""
    return size * (100 - percent) // 100 + 1


def shingled(docs: DataFrame, words: int, percent: int | None = None) -> DataFrame:
    """(id, n_shingles, node, hashes) of each document (id, text), ``node`` standing for its set.

    With ``percent`` only the smallest hashes are kept, as many as linked sets must show.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_hashes(text.as_py(), words) for text in part.column(1)]
                shown = [h if percent is None else h[: sampled(len(h), percent)] for h in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(h.tobytes()) if len(h) else None for h in sets], pa.binary()),
                        pa.array([h.view(np.int64) for h in shown], pa.list_(pa.int64())),
                    ],
                    names=["id", "n_shingles", "node", "hashes"],
                )

    return docs.mapInArrow(run, "id long, n_shingles long, node binary, hashes array<long>")


def _repeated(each: DataFrame) -> DataFrame:
    """Rows (number, shingle, often) of ``each`` whose shingle occurs in several sets."""
    often = each.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    return each.join(often, "shingle")


def _least(size: Column, percent: int) -> Column:
    return F.ceil(size * percent / 100)


def possibly_linked(nodes: DataFrame, percent: int) -> DataFrame:
    """The nodes of which enough shown hashes occur in other nodes too."""
    each = nodes.select("number", F.explode("hashes").alias("shingle"))
    shared = _repeated(each).groupBy("number").agg(F.count("*").alias("shared"))
    needed = F.floor(_least(F.col("n_shingles"), percent) * (100 - percent) / 100) + 1
    return nodes.join(shared, "number").where(F.col("shared") >= needed).select("number", "id", "node")


def ordered(sets: DataFrame, percent: int) -> DataFrame:
    """(number, size, path): shingles that occur in several sets, the most frequent first.

    Sets with too many shingles of their own to be linked are left out.
    """
    each = sets.select("number", "size", F.explode("hashes").alias("shingle"))
    path = F.sort_array(F.collect_list(F.struct("often", "shingle")), asc=False)["shingle"]
    paths = _repeated(each).groupBy("number").agg(F.first("size").alias("size"), path.alias("path"))
    return paths.where(F.size("path") >= _least(F.col("size"), percent))


def families(paths: DataFrame, percent: int) -> DataFrame:
    """(number, family, degree): nodes connected by the rarest shingles that linked sets must share."""
    rarest = F.size("path") - _least(F.col("size"), percent) + 1
    ends = paths.select("number", F.explode(F.slice("path", (-rarest).cast("int"), rarest.cast("int"))).alias("shingle"))
    heads = ends.groupBy("shingle").agg(F.min("number").alias("head"), F.count("*").alias("n")).where("n > 1")
    bonds = saved(ends.join(heads, "shingle").select("number", "head", "n"), "bonds")
    degree = bonds.groupBy("number").agg(F.sum("n").alias("degree"))
    labels = components(bonds.where("number != head").select("number", "head").distinct().toDF("a", "b"))
    return labels.toDF("number", "family").join(degree, "number")


def tree_links(tree: pd.DataFrame, probes: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) that connect the sets of ``tree`` and ``probes`` (number, label, size, path).

    Sets with one label count as connected. The tree is the list of its paths in
    order: a branch is a range of it, and what its first and last path have in common is
    common to all.
    """
    tree = tree.iloc[sorted(range(len(tree)), key=lambda i: tree["path"].iat[i].tobytes())]
    paths, sizes = tree["path"].to_list(), tree["size"].to_numpy()
    lengths = np.array([len(p) for p in paths])
    known = np.intersect1d(np.concatenate(paths), np.concatenate(probes["path"].to_list()))
    holds = np.zeros((len(known) + 1, len(probes)), np.uint8)
    for i, path in enumerate(probes["path"]):
        holds[np.searchsorted(known, np.intersect1d(path, known)), i] = 1
    places = []
    for path in paths:
        at = np.minimum(np.searchsorted(known, path), len(known) - 1) if len(known) else np.zeros(len(path), int)
        places.append(np.where(known[at] == path, at, len(known)) if len(known) else at)
    own, shared_length = probes["size"].to_numpy(), np.array([len(p) for p in probes["path"]])
    _, label = np.unique(np.concatenate([tree["label"], probes["label"]]), return_inverse=True)
    below, walking = label[: len(tree)], label[len(tree) :]  # views, so a new link shows in both
    links = []

    def enough(common, total):
        return (100 + percent) * common >= percent * total

    stack = [(0, len(paths), 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        lo, hi, depth, rows, common = stack.pop()
        if (below[lo:hi] == below[lo]).all():
            new = walking[rows] != below[lo]
            rows, common = rows[new], common[new]
        if not len(rows):
            continue
        first, last = paths[lo], paths[hi - 1]
        short = min(len(first), len(last))
        apart = np.flatnonzero(first[depth:short] != last[depth:short])
        end = depth + int(apart[0]) if len(apart) else short
        common = common + holds[places[lo][depth:end]][:, rows].sum(axis=0, dtype=np.int64)
        left = np.minimum(shared_length[rows] - common, lengths[lo:hi].max() - end)
        stay = enough(common + left, own[rows] + sizes[lo:hi].min())
        rows, common = rows[stay], common[stay]
        while lo < hi and lengths[lo] == end:
            for x in rows[enough(common, own[rows] + sizes[lo])]:
                if walking[x] != below[lo]:
                    links.append((tree["number"].iat[lo], probes["number"].iat[x]))
                    label[label == walking[x]] = below[lo]
            lo += 1
        if lo < hi and len(rows):
            following = np.array([paths[i][end] for i in range(lo, hi)])
            edges = [lo, *(lo + 1 + np.flatnonzero(np.diff(following))), hi]
            stack += [(a, b, end, rows, common) for a, b in zip(edges, edges[1:])]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _joined(tasks: DataFrame, percent: int) -> DataFrame:
    """The links of each task's tree rows with its other rows; without tree rows, of all with all."""

    def run(both: pd.DataFrame) -> pd.DataFrame:
        tree, probes = both[both["tree"]], both[~both["tree"]]
        if both["mixed"].iat[0] and not (len(tree) and len(probes)):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        return tree_links(tree if len(tree) else probes, probes, percent)

    # Dealt by number, as small tables can be much work: merged by size, all of it would meet in one task.
    keys = ["family", "i", "j"]
    parts = int(tasks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks.repartition(parts, *keys).groupBy(*keys).applyInPandas(run, "a long, b long")


def _blocks() -> Column:
    """How many blocks a group of sets needs."""
    return F.ceil(F.greatest(F.count("*") / SETS, F.sum("size") / SHINGLES))


def family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked sets of each family, in two rounds."""
    shape = members.groupBy("family").agg(
        _blocks().alias("blocks"), F.max_by("number", F.struct("degree", "number")).alias("centre")
    )
    block = F.when(F.col("number") == F.col("centre"), 0).otherwise(F.pmod(F.xxhash64("number"), "blocks"))
    rows = saved(members.join(shape, "family").withColumn("block", block), "family-members")
    columns = ["family", "i", "j", "tree", "mixed", "number", "label", "size", "path"]
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    # Every block meets block 0, which meets itself.
    base = rows.withColumn("label", F.col("number")).withColumn("i", zero)
    others = base.withColumns({"j": F.col("block"), "tree": F.lit(False), "mixed": F.col("block") > 0})
    first = base.where("block = 0 and blocks > 1").withColumns(
        {"j": F.explode(F.sequence(one, F.col("blocks") - 1)), "tree": F.lit(True), "mixed": F.lit(True)}
    )
    links = saved(_joined(others.select(columns).union(first.select(columns)), percent), "links")

    # Of families with more blocks, what is not connected with the centre meets all others.
    large = rows.where("blocks > 1")
    if links.isEmpty() or large.isEmpty():
        return links if large.isEmpty() else links.union(_rest(large.withColumn("label", F.col("number")), columns, percent))
    labels = components(links).toDF("number", "label")
    return links.union(
        _rest(large.join(labels, "number", "left").withColumn("label", F.coalesce("label", "number")), columns, percent)
    )


def _rest(rows: DataFrame, columns: list[str], percent: int) -> DataFrame:
    """Links of sets that are not connected with their family's centre, with the whole family."""
    main = rows.where("number = centre").select("family", F.col("label").alias("main"))
    apart = saved(rows.join(main, "family").where("label != main"), "apart")
    parts = apart.groupBy("family").agg(_blocks().alias("parts"))
    zero = F.lit(0).cast("long")
    tree = apart.join(parts, "family").withColumns(
        {"i": F.pmod(F.xxhash64("number"), "parts"), "j": F.explode(F.sequence(zero, F.col("blocks") - 1)), "tree": F.lit(True), "mixed": F.lit(True)}
    )
    probes = rows.join(parts, "family").withColumns(
        {"i": F.explode(F.sequence(zero, F.col("parts") - 1)), "j": F.col("block"), "tree": F.lit(False), "mixed": F.lit(True)}
    )
    return saved(_joined(tree.select(columns).union(probes.select(columns)), percent), "links")


def linked_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``docs`` (id long, text string) linked by their word shingles.

    Returns one row per input row: ``id``, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to, itself included. Missing and blank texts have an
    empty set and are linked with nothing. Rows that repeat an id are treated one by
    one; a row without an id can be linked but never names a group that has an id.
    """
    docs = docs.toDF("id", "text")
    shown = saved(shingled(docs, words, percent), "shown-shingles")
    nodes = saved(
        shown.where("node is not null")
        .groupBy("node")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("hashes").alias("hashes"))
        .withColumn("number", F.monotonically_increasing_id()),
        "nodes",
    )
    wanted = saved(possibly_linked(nodes, percent), "possibly-linked")
    # One text of each node; an id that repeats brings others, which the join with the nodes drops.
    ids = wanted.select(F.col("id").alias("first")).distinct()
    texts = docs.join(ids, F.col("id").eqNullSafe(F.col("first")), "left_semi")
    sets = saved(
        shingled(texts, words)
        .select("node", F.col("n_shingles").alias("size"), "hashes")
        .dropDuplicates(["node"])
        .join(wanted.select("node", "number"), "node"),
        "shingle-sets",
    )
    paths = saved(ordered(sets, percent), "ordered-sets")
    members = paths.join(families(paths, percent), "number")
    labels = components(family_links(members, percent)).toDF("number", "label")

    grouped = nodes.select("node", "number", "id").join(labels, "number", "left").withColumn(
        "label", F.coalesce("label", "number")
    )
    smallest = grouped.groupBy("label").agg(F.min("id").alias("component_id"))
    found = grouped.join(smallest, "label").select("node", "component_id")
    return shown.select("id", "n_shingles", "node").join(found, "node", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def documents_sharing_ngrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return linked_documents(docs, words=3, percent=90).withColumnRenamed("id", "doc_id")
