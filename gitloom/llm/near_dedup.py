"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct word shingles. Two documents are linked
when their sets are alike enough; linked documents, directly or through others,
form one group, of which the smallest id stays.

1. Equal sets are one node, so exact copies cost one row however many there are.
2. Each node gets a signature from a single hash of each shingle: the hash space
   is cut into bins and each bin keeps its smallest hash. An empty bin takes the
   value of the first filled bin in an order of its own (optimal densification).
3. Signatures are cut into bands; nodes with an equal band share a bucket. A
   bucket of n nodes gives n - 1 candidate links, all to the node that shares
   most buckets with others: copies of one original then meet the original.
4. Full shingle sets confirm each candidate, and say in which shingles a node
   differs from its centre.
5. Nodes that are still apart from their centre's group are compared with all
   others of that centre. The differences from the centre, which are short, give
   the exact similarity of any two. So no pair that shares a bucket is left out,
   and only links are ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.llm.shared import saved, table

BINS = 128
#: 32 bands of 4: a pair at similarity 0.8 shares no bucket once in 20 million.
BAND_ROWS = 4
#: Nodes on either side of one comparison, and shingles compared at a time.
SIDE = 512
SLICE = 4096

_RANDOM = np.random.default_rng(20_170_806)
_PROBES = np.array([_RANDOM.permutation(BINS) for _ in range(BINS)])
_EDGES = np.arange(BINS + 1, dtype=np.float64) * 2.0 ** 64 / BINS
_STARTS = np.array([int(e) for e in _EDGES[:-1]], dtype=np.uint64)
_ODD = _RANDOM.integers(0, 2 ** 63, BINS + 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit sums."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; A-Z count as a-z.

    A text with fewer words than a shingle is one shingle; without words, none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))], np.uint64)
    each = np.array(list(map(xxhash.xxh3_64_intdigest, found)), np.uint64)
    n = len(each) - words + 1
    total = np.zeros(n, np.uint64)
    for k in range(words):
        total += each[k : k + n] * _ODD[BINS + k]
    return np.unique(_mix(total))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, with empty bins filled from others."""
    first = np.searchsorted(hashes, _STARTS)
    filled = first < np.append(first[1:], len(hashes))
    out = np.zeros(BINS, np.uint64)
    out[filled] = hashes[first[filled]]
    if not filled.all():
        order = _PROBES[~filled]
        out[~filled] = out[order[np.arange(len(order)), filled[order].argmax(axis=1)]]
    return out


def band_keys(sig: np.ndarray) -> np.ndarray:
    return _mix((sig * _ODD[:BINS]).reshape(-1, BAND_ROWS).sum(axis=1) + np.arange(BINS // BAND_ROWS, dtype=np.uint64))


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its id, set size, the key of its set and its bucket keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sizes, keys, buckets = [], [], []
                for text in part.column(1):
                    h = shingle_hashes(text.as_py(), words)
                    sizes.append(len(h))
                    keys.append(xxhash.xxh3_128_digest(h.tobytes()) if len(h) else None)
                    buckets.append(_signed(band_keys(signature(h))) if len(h) else None)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(buckets, pa.list_(pa.int64())),
                    ],
                    names=["id", "n_shingles", "node", "buckets"],
                )

    return docs.mapInArrow(run, "id long, n_shingles long, node binary, buckets array<long>")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Each set once, under its key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = [shingle_hashes(t.as_py(), words) for t in batch.slice(at, 500).column(0)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([xxhash.xxh3_128_digest(h.tobytes()) for h in sets], pa.binary()),
                        pa.array([_signed(h) for h in sets], pa.list_(pa.int64())),
                    ],
                    names=["node", "hashes"],
                )

    return docs.mapInArrow(run, "node binary, hashes array<long>")


def _compared(stars: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, centre) with both set sizes together and the shingles that only one of them has."""
    both = stars.join(sets.select("node", F.col("hashes").alias("own")), "node").join(
        sets.select(F.col("node").alias("centre"), F.col("hashes").alias("its")), "centre"
    )
    differing = F.concat(F.array_except("own", "its"), F.array_except("its", "own"))
    return both.select(
        "node", "centre", F.size("own").alias("size"), F.size("its").alias("centre_size"), differing.alias("differing")
    )


def _alike(total, differing, percent: int):
    """Whether sets of ``total`` size together that differ in ``differing`` shingles reach the similarity."""
    return 100 * (total - differing) >= percent * (total + differing)


def links_between(apart: pd.DataFrame, others: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) between nodes of two tables of one centre: node, label, size, differing.

    Two sets differ where just one of them differs from the centre. One link is
    enough for each node of ``apart`` and each label of ``others``.
    """
    mine, theirs = (
        (np.concatenate(t["differing"].to_list()), np.repeat(np.arange(len(t)), t["differing"].map(len)))
        for t in (apart, others)
    )
    common = np.intersect1d(mine[0], theirs[0])
    shared = np.zeros((len(apart), len(others)), np.float32)
    for at in range(0, len(common), SLICE):
        part, sides = common[at : at + SLICE], []
        for (values, rows), n in ((mine, len(apart)), (theirs, len(others))):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            there = part[place] == values
            side = np.zeros((n, len(part)), np.float32)
            side[rows[there], place[there]] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    counts = [t["differing"].map(len).to_numpy(np.int64) for t in (apart, others)]
    differing = counts[0][:, None] + counts[1][None] - 2 * shared.astype(np.int64)
    total = apart["size"].to_numpy(np.int64)[:, None] + others["size"].to_numpy(np.int64)[None]
    new = apart["label"].to_numpy()[:, None] != others["label"].to_numpy()[None]
    a, b = np.nonzero(new & _alike(total, differing, percent))
    found = pd.DataFrame(
        {"a": apart["node"].to_numpy()[a], "b": others["node"].to_numpy()[b], "label": others["label"].to_numpy()[b]}
    )
    return found.drop_duplicates(["a", "label"])[["a", "b"]]


def _links_past_centres(compared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links of nodes outside their centre's group with the centre's other nodes."""
    rows = (
        compared.join(labels, "node", "left")
        .join(labels.select(F.col("node").alias("centre"), F.col("label").alias("main")), "centre", "left")
        .withColumn("label", F.coalesce("label", "node"))
        .withColumn("apart", F.col("label") != F.coalesce("main", "centre"))
        .select("centre", "node", "label", "size", "differing", "apart")
    )
    rows = saved(rows, "past-centres")
    parts = (
        rows.groupBy("centre")
        .agg(F.count("*").alias("n"), F.count(F.when(F.col("apart"), 1)).alias("n_apart"))
        .where("n > 1 and n_apart > 0")
        .select("centre", F.ceil(F.col("n") / SIDE).alias("all"), F.ceil(F.col("n_apart") / SIDE).alias("some"))
    )
    rows = rows.join(parts, "centre")
    # Every part of the one side meets every part of the other, in a task of its own.
    own = {n: F.pmod(F.xxhash64("node"), F.col(n)) for n in ("all", "some")}
    every = {n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("all", "some")}
    others = rows.withColumn("i", own["all"]).withColumn("j", every["some"]).withColumn("apart", F.lit(False))
    apart = rows.where("apart").withColumn("j", own["some"]).withColumn("i", every["all"])

    def run(both: pd.DataFrame) -> pd.DataFrame:
        a, b = both[both["apart"]], both[~both["apart"]]
        return links_between(a, b, percent) if len(a) and len(b) else pd.DataFrame({"a": [], "b": []})

    # The joins have left the rows dealt by centre alone, which would keep a centre's parts in one task.
    both = others.unionByName(apart).repartition("centre", "i", "j")
    return both.groupBy("centre", "i", "j").applyInPandas(run, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every linked node; nodes that reach each other share a label.

    Each round takes the smallest label among the neighbours and then the label
    of that label, so the rounds grow with the logarithm of a group's diameter.
    """
    edges = saved(links.union(links.select("b", "a")).distinct().toDF("node", "near"), "edges")
    labels = saved(edges.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("label")), "labels")
    while True:
        near = (
            edges.join(labels.toDF("near", "other"), "near").groupBy("node").agg(F.min("other").alias("other"))
        )
        lower = labels.join(near, "node").select("node", "label", F.least("label", "other").alias("lower"))
        jump = labels.toDF("lower", "next")
        after = saved(
            lower.join(jump, "lower").select("node", "label", F.least("lower", "next").alias("new")), "labels"
        )
        labels = after.select("node", F.col("new").alias("label"))
        if after.where(F.col("new") != F.col("label")).isEmpty():
            return labels


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicates among ``docs`` (id long, text string).

    Returns one row per input row: ``id``, ``n_shingles``, ``component_id`` (the
    smallest id of its group, its own if it is linked with nothing) and ``kept``
    (whether it is that id). Null and blank texts have an empty set and are
    linked with nothing. Rows that repeat an id are treated one by one. A row
    without an id can be linked but never stands for a group that has an id.
    """
    docs = docs.toDF("id", "text")
    signed = saved(signatures(docs, words), "signatures")
    nodes = saved(
        signed.where("node is not null")
        .groupBy("node")
        .agg(F.min("id").alias("id"), F.first("buckets").alias("buckets")),
        "nodes",
    )

    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(placed.join(shared, "bucket"), "members")
    degree = members.groupBy("node").agg(F.sum("n").alias("degree"))
    centres = saved(
        members.join(degree, "node").groupBy("bucket").agg(F.max(F.struct("degree", "node"))["node"].alias("centre")),
        "centres",
    )
    stars = members.join(centres, "bucket").where("node != centre").select("node", "centre").distinct()

    wanted = nodes.join(degree, "node", "left_semi").select("id").distinct()
    sets = saved(
        _shingle_sets(docs.join(wanted, "id").select("text"), words).dropDuplicates(["node"]), "shingle-sets"
    )
    compared = saved(_compared(stars, sets), "compared")
    alike = _alike(F.col("size") + F.col("centre_size"), F.size("differing"), percent)
    links = saved(compared.where(alike).select("node", "centre").toDF("a", "b"), "links")
    labels = components(links)
    more = saved(_links_past_centres(compared, labels, percent), "links")
    if not more.isEmpty():
        labels = components(links.union(more))

    grouped = nodes.select("node", "id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = grouped.groupBy("label").agg(F.min("id").alias("component_id"))
    found = grouped.join(smallest, "label").select("node", "component_id")
    return signed.join(found, "node", "left").select(
        "id",
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_duplicates(table(spark, sf_dir, "documents").select("doc_id", "text"), words=2)
    return found.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns kept.

    Rows are told apart by a key of their own, as a doc_id may repeat or be null.
    The row with the smallest doc_id stays; rows without one stay only in groups
    that have none.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "rows", "zstd")
    found = near_duplicates(rows.select("key", "row.text"))
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "key")
    first = (
        found.join(rows.select("key", order.alias("order")), found["id"] == rows["key"])
        .groupBy("component_id")
        .agg(F.min("order")["key"].alias("key"))
    )
    return rows.join(first, "key", "left_semi").select("row.*")
