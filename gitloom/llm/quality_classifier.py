"""A quality classifier that learns from crude labellers.

Several crude labellers vote on each document: good, poor or no opinion. How far
each can be trusted is estimated from how they agree, by expectation-maximisation
over the patterns of votes. The resulting probabilities are the labels from
which a linear scorer over hashed word shapes is trained; it also judges
documents on which the labellers are silent or split.

Most labellers look at form. Two look for abusive words, which each has learned from
its own half of the documents that are known to be toxic or not.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.llm.shared import WordMemory, saved, table
from gitloom.operators.sieve import sieved

#: Hashed word shapes, then features of their own: two for abusive words, repeated words and a constant.
SHAPES = 254
FEATURES = SHAPES + 4
#: An abusive word is in so many of the toxic documents, and so few of those that hold it are clean.
LEAST_TOXIC = 0.03
MOST_CLEAN = 0.05
#: Documents that the scorer is trained on, at most.
TRAINING = 20_000
STEPS = 400
#: Least probability of being good at which a document is kept.
KEPT_FROM = 0.5

GOOD, POOR, SILENT = "1", "0", "-"
#: Labellers: a measure, up to which value it speaks for a document, and from which against it.
#: Their fields overlap: each kind of junk is seen by two or more.
LABELLERS = (
    ("words that are not just letters and a stop", 0.10, 0.40),
    ("marks per word", 0.10, 0.30),
    ("words in capitals", 0.10, 0.30),
    ("words equal to the one before", 0.02, 0.10),
    ("words seen earlier in the text", 0.75, 0.90),
    ("any abusive word of the first half", 0, 1),
    ("any abusive word of the second half", 0, 1),
)
ORDINARY = re.compile(r"[\"'(]?x(['-]x)*[.,;:?!)\"']?")
MARKS = re.compile(r"[^\w.,;:?'\"()-]")


def shape(word: str) -> str:
    """A word with runs of letters as ``x`` or ``X``, runs of digits as 0 and runs of one mark as that mark."""
    word = re.sub(r"[^\W\d_]+", lambda m: "X" if m[0].isupper() and len(m[0]) > 1 else "x", word)
    return re.sub(r"(\W)\1+", r"\1", re.sub(r"\d+", "0", word))


def abusive_words(docs: DataFrame, known: DataFrame) -> list[set[str]]:
    """Words typical of toxic documents, from each half of ``known`` (doc_id, toxic) on its own.

    Counts documents, not occurrences. There are at most ``1 / LEAST_TOXIC`` times as
    many such words as a toxic document has words.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")
    known = known.toDF("doc_id", "toxic")
    asked = sieved(docs.toDF("doc_id", "text"), "doc_id", known.select("doc_id")).where("possible")
    # What is shuffled are the distinct words of documents that may be known; no word holds a blank.
    texts = asked.select("doc_id", F.array_join(words, " ").alias("words")).join(known.hint("merge"), "doc_id").select(
        half.alias("half"), (F.col("toxic") == 1).cast("int").alias("toxic"), F.split("words", " ").alias("words")
    )
    toxic = F.broadcast(texts.groupBy("half").agg(F.sum("toxic").alias("toxic_docs")))
    # A plain explode would have Spark split each text once more, to leave out those without words.
    counts = texts.select("half", "toxic", F.explode_outer("words").alias("word")).groupBy("half", "word").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("n")
    )
    typical = (F.col("bad") >= LEAST_TOXIC * F.col("toxic_docs")) & (F.col("n") - F.col("bad") <= MOST_CLEAN * F.col("n"))
    found: list[set[str]] = [set(), set()]
    for row in counts.join(toxic, "half").where(typical & (F.col("bad") >= 3) & (F.col("word") != "")).collect():
        found[row["half"]].add(row["word"])
    return found


def _describe(words: list[str], abusive: list[set[str]]) -> list[tuple[int, ...]]:
    """Per word: hashed shape, if out of the ordinary, its marks, if in capitals, if abusive by each half."""
    plain = [set(re.findall(r"[^\W_]+", w.lower())) for w in words]
    return [
        (
            zlib.crc32(s.encode("utf-8", "replace")) % SHAPES,
            not ORDINARY.fullmatch(s),
            len(MARKS.findall(w)),
            "X" in s,
            *(not half.isdisjoint(p) for half in abusive),
        )
        for w, s, p in zip(words, map(shape, words), plain, strict=True)
    ]


class Features:
    """Feature vectors and votes of texts; what is known of a word is remembered."""

    def __init__(self, abusive: list[set[str]]):
        self.abusive = abusive
        self.rows = np.zeros((1024, 6), np.int64)
        self.memory = WordMemory(self._learn)

    def _learn(self, words: list[str]) -> range:
        at = len(self.memory)
        if at + len(words) > len(self.rows):
            self.rows = np.concatenate([self.rows[:at], np.zeros((at + 2 * len(words), 6), np.int64)])
        self.rows[at : at + len(words)] = _describe(words, self.abusive)
        return range(at, at + len(words))

    def of(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
        split = [t.split() for t in texts]
        self.memory.learn(chain.from_iterable(split))
        for words in split:
            vector = np.zeros(FEATURES, np.float32)
            vector[-1] = 1
            if not words:
                yield vector, SILENT * len(LABELLERS)
                continue
            at = np.fromiter(map(self.memory.__getitem__, words), np.int64, len(words))
            rows, n = self.rows[at], len(at)
            vector[:SHAPES] = np.bincount(rows[:, 0], minlength=SHAPES) / n
            vector[-2] = repeats = float((at[1:] == at[:-1]).mean()) if n > 1 else 0.0
            vector[-4:-2] = abuse = rows[:, 4:].max(axis=0)
            values = (*rows[:, 1:4].mean(axis=0), repeats, 1 - len(np.unique(at)) / n, *abuse)
            yield vector, "".join(
                POOR if v >= high else GOOD if v <= low else SILENT
                for v, (_, low, high) in zip(values, LABELLERS, strict=True)
            )


def posteriors(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability that a document with each pattern of votes is good.

    Estimates how often each labeller, when it speaks, is right about good and
    about poor documents. Silence says nothing.
    """
    if not patterns:
        return {}
    names = list(patterns)
    counts = np.array([patterns[p] for p in names], float)
    votes = np.array([[[v == k for k in (GOOD, POOR)] for v in p] for p in names], float)
    # To start with, one labeller that finds a fault is believed.
    good = np.array([0.1 if POOR in p else 0.9 for p in names])
    for _ in range(rounds):
        odds, logs = [], []
        for share in (good, 1 - good):
            weight = counts * share
            odds.append((weight.sum() + 1) / (counts.sum() + 2))
            each = np.einsum("p,plk->lk", weight, votes) + 0.5
            each /= each.sum(axis=1, keepdims=True)
            logs.append(np.log(odds[-1]) + np.einsum("plk,lk->p", votes, np.log(each)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(names, good.tolist(), strict=True))


def train(vectors: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Weights of a logistic scorer for labels between 0 and 1; both classes count alike."""
    if not len(vectors):
        return np.zeros(vectors.shape[1])
    scale = np.sqrt((vectors**2).mean(axis=0)) + 1e-3
    x = vectors / scale
    balance = labels / max(labels.sum(), 1) + (1 - labels) / max((1 - labels).sum(), 1)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= 0.5 * (x.T @ ((p - labels) * balance) + 1e-4 * weights)
    return weights / scale


def classify(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Judge ``docs`` (doc_id long, text string): doc_id, votes, label, score, kept.

    ``known`` (doc_id, toxic) tells of some documents whether they are toxic; without
    it no word counts as abusive. Repeated rows are judged each.

    ``label`` is the labellers' joint probability that the document is good,
    ``score`` the trained scorer's. All documents count for the labellers'
    accuracy; the scorer is trained on ``TRAINING`` of them at most, chosen by a
    hash. Null and blank texts get a score of 0.
    """
    abusive = abusive_words(docs, known) if known is not None else [set(), set()]
    loaded: list[Features] = []

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not loaded:
            loaded.append(Features(abusive))
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            found = list(loaded[0].of([t or "" for t in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([v for _, v in found], pa.string()),
                    pa.array([x.tobytes() for x, _ in found], pa.binary()),
                ],
                names=["doc_id", "votes", "vector"],
            )

    described = saved(docs.toDF("doc_id", "text").mapInArrow(describe, "doc_id long, votes string, vector binary"), "features")
    label = posteriors(dict(described.groupBy("votes").count().collect()))
    some = described.orderBy(F.xxhash64("doc_id")).limit(TRAINING).select("votes", "vector").toArrow()
    vectors = np.frombuffer(b"".join(some["vector"].to_pylist()), np.float32).reshape(-1, FEATURES)
    weights = train(vectors, np.array([label[v] for v in some["votes"].to_pylist()]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.float32).reshape(-1, FEATURES)
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            p[x[:, :SHAPES].sum(axis=1) == 0] = 0
            votes = batch.column(1)
            labels = pa.array([label[v] for v in votes.to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), votes, labels, pa.array(p, pa.float64())], names=["doc_id", "votes", "label", "score"]
            )

    scored = described.mapInArrow(score, "doc_id long, votes string, label double, score double")
    return scored.withColumn("kept", F.col("score") >= KEPT_FROM)


def classified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document."""
    known = table(spark, sf_dir, "labels").where("toxic is not null").select("doc_id", "toxic")
    return classify(table(spark, sf_dir, "documents").select("doc_id", "text"), known)
