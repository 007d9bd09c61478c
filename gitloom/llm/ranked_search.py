"""Ranked word search over whole texts, by an index in strata of equal length factor.

A document scores by how often it holds a query's terms, weighed by how rare each
term is and damped by the document's length. The length enters only through one
number, the factor m, so documents are indexed in strata of equal m:

1. One pass over the texts counts the terms that the queries ask for, and the
   length of every document.
2. With the totals of the corpus, each document gets its m. Documents are dealt
   and sorted by m, so a stratum of any size spreads over tasks.
3. In a stratum a term's postings lie by their count tf, and what a count is worth
   is worked out once for all documents that share it. The greatest count of each
   term bounds what any document of the stratum can score.
4. Each query visits the strata by that bound, highest first, and stops at the first
   that cannot reach its k-th best score so far.

Scores are whole numbers, so the ranks are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gitloom.llm.shared import saved, table

#: Distinct terms that one pass answers; longer query lists take several passes.
TERMS_A_PASS = 100_000
#: Documents whose strata a task orders at once.
DOCUMENTS_AT_ONCE = 50_000
#: Stands for a missing id inside tasks, so that it sorts last.
NO_ID = 2**63 - 1

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z count as a-z.
_TERM_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))

Query = tuple[int, dict[int, int]]  # id, times of each term


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats kept; none for a missing text."""
    return (text or b"").translate(_TERM_BYTES).split()


def passes(items: Iterable[tuple[int, bytes | None]]) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    """The queries in blocks, each with its terms numbered; those without terms are left out."""
    numbers: dict[bytes, int] = {}
    queries: list[Query] = []
    for item, text in items:
        times = Counter(terms(text))
        if numbers and len(numbers) + len(times) > TERMS_A_PASS:
            yield numbers, queries
            numbers, queries = {}, []
        own = {numbers.setdefault(t, len(numbers)): n for t, n in times.items()}
        if own:
            queries.append((item, own))
    if queries:
        yield numbers, queries


def counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts): each document's length in terms and how often it holds the numbered ones."""
    wanted = numbers.keys()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                lengths, held, counts = [], [], []
                for text in part.column(1):
                    found = terms(text.as_py())
                    times = Counter(found)
                    own = wanted & times.keys()
                    lengths.append(len(found))
                    held.append([numbers[t] for t in own])
                    counts.append([times[t] for t in own])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(lengths, pa.int64()),
                        pa.array(held, pa.list_(pa.int32())),
                        pa.array(counts, pa.list_(pa.int64())),
                    ],
                    names=["id", "n", "terms", "counts"],
                )

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(
        run, "id long, n long, terms array<int>, counts array<long>"
    )


class Strata:
    """Postings of some documents, by stratum, term and count."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, held: list[np.ndarray], counts: list[np.ndarray], weights: np.ndarray):
        self.ids = ids
        factors, stratum = np.unique(m, return_inverse=True)
        doc = np.repeat(np.arange(len(ids)), [len(h) for h in held])
        term, tf, s = np.concatenate(held), np.concatenate(counts), stratum[doc]
        order = np.lexsort((tf, s, term))
        self.doc, term, tf, s = doc[order], term[order], tf[order], s[order]
        # What a count is worth, once for each stratum, term and count.
        new = np.ones(len(tf), bool)
        new[1:] = (np.diff(tf) != 0) | (np.diff(s) != 0) | (np.diff(term) != 0)
        worth = weights[term[new]] * (1_000_000_000 * tf[new] // (1000 * tf[new] + 8 * factors[s[new]]))
        self.worth = worth[np.cumsum(new) - 1]
        # A run holds a term's postings in one stratum; its last posting has the greatest count.
        new[1:] = (np.diff(s) != 0) | (np.diff(term) != 0)
        self.start = np.flatnonzero(new)
        self.end = np.append(self.start[1:], len(tf))
        self.stratum = s[self.start]
        self.most = self.worth[self.end - 1]
        self.runs = np.searchsorted(term[self.start], np.arange(len(weights) + 1))
        self.n = len(factors)

    def best(self, times: dict[int, int], k: int, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The k best (-score, id) among ``known`` and these documents."""
        runs = [np.arange(self.runs[t], self.runs[t + 1]) for t in times]
        each = np.repeat(list(times.values()), [len(r) for r in runs])
        run = np.concatenate(runs)
        bound = np.zeros(self.n, np.int64)
        np.add.at(bound, self.stratum[run], each * self.most[run])
        by = np.argsort(self.stratum[run], kind="stable")
        run, each = run[by], each[by]
        edges = np.searchsorted(self.stratum[run], np.arange(self.n + 1))
        for s in np.argsort(-bound, kind="stable"):
            if bound[s] <= 0 or len(known) == k and bound[s] < -known[-1][0]:
                break
            own = range(edges[s], edges[s + 1])
            docs = np.concatenate([self.doc[self.start[run[i]] : self.end[run[i]]] for i in own])
            parts = np.concatenate([each[i] * self.worth[self.start[run[i]] : self.end[run[i]]] for i in own])
            docs, place = np.unique(docs, return_inverse=True)
            scores = np.zeros(len(docs), np.int64)
            np.add.at(scores, place, parts)
            ids = self.ids[docs]
            top = np.lexsort((ids, -scores))[:k]
            found = [(-int(scores[i]), int(ids[i])) for i in top if scores[i] > 0]
            known = sorted([*known, *found])[:k]
        return known


def best_of_strata(indexed: DataFrame, queries: list[Query], weights: np.ndarray, k: int) -> DataFrame:
    """(item_id, id, score): the best k of each task's documents, which come sorted by m."""

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= DOCUMENTS_AT_ONCE:
                yield pa.Table.from_batches(held)
                held = []
        if any(b.num_rows for b in held):
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for part in some(batches):
            strata = Strata(
                part["id"].fill_null(NO_ID).to_numpy(),
                part["m"].to_numpy(),
                part["terms"].to_pandas().to_list(),
                part["counts"].to_pandas().to_list(),
                weights,
            )
            best = [strata.best(times, k, known) for (_, times), known in zip(queries, best, strict=True)]
        rows = [(item, i, -score) for (item, _), known in zip(queries, best, strict=True) for score, i in known]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["item_id", "id", "score"]
            )

    return indexed.mapInArrow(run, "item_id long, id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best of ``docs`` (id long, text string) for each of ``items`` (item_id long, text string).

    Returns (item_id, rank, id, score) with ranks from 1 and scores above 0; equal
    scores go by id, a missing id last. Missing and empty texts hold no terms, so
    they find nothing and are not found. Documents that repeat an id are ranked
    one by one; a repeated item is answered once.
    """
    docs, items = docs.toDF("id", "text"), items.toDF("item_id", "text").distinct()
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item_id long, id long, score long")
    asked = items.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator()
    for numbers, queries in passes((r.item_id, r.text) for r in asked):
        counts = saved(counted(docs, numbers), "term-counts")
        n_docs, length = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        # At most TERMS_A_PASS rows.
        holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array(
            [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(numbers))], np.int64
        )
        factor = F.expr(f"100 - 75 + ((75 * n * {n_docs}L) div {length}L)")
        indexed = (
            counts.where(F.size("terms") > 0)
            .select("id", factor.alias("m"), "terms", "counts")
            .repartitionByRange("m", "id")
            .sortWithinPartitions("m")
        )
        found = found.union(best_of_strata(indexed, queries, weights, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias("id"), "score"
    )


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    items = table(spark, sf_dir, "benchmark").select("item_id", "text")
    return ranked(docs, items).withColumnRenamed("id", "doc_id")
