"""Language identification with character n-gram models.

One interpolated Kneser-Ney model per language predicts each letter of a word
from the three before it. The models lie side by side in sorted arrays of 64-bit
n-gram keys. A text belongs to the language under which its letters cost the
fewest bits on average; it is rejected if even that cost is far beyond what
texts of that language cost. Every labelled text counts, for the models and for
the limits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.llm.shared import WordMemory, saved, table

ORDER = 4
DISCOUNT = 0.75
#: Deviations beyond the usual cost at which a text is rejected. Texts that mix two known languages
#: lie up to 20 beyond it, rarely over 10; those in an unknown one mostly over 20.
REJECT_AT = 14.0
#: Letters from which on a longer text's cost doesn't get steadier.
STEADY = 200
#: Texts by whose weight the deviation of all languages counts in that of each one.
POOLED = 20
#: Letters that count as independent evidence at most, for the score.
EVIDENCE = 50

_UNIT = np.uint64(16)


def letters_only(word: str) -> str:
    """The word's letters in lower case."""
    word = word.strip(punctuation)
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def words_of(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def ngram_keys(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One key per letter and word end: the character and the three before it, 16 bits each.

    Returns the keys and the position of each word's first key. Contexts start
    anew with each word. Characters beyond 16 bits share the keys of others.
    """
    joined = "\0\0\0" + "".join(w + "\1\0\0\0" for w in words)
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(points > 0xFFFF, points & 0x7FFF | 0x8000, points).astype(np.uint64)
    keys = (codes[:-3] << np.uint64(48)) | (codes[1:-2] << np.uint64(32)) | (codes[2:-1] << _UNIT) | codes[3:]
    sizes = np.array([len(w) + 1 for w in words])
    return keys[codes[3:] != 0], np.cumsum(sizes) - sizes


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, weights, len(found))


def _lookup(table_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` in a sorted array, and which are really there."""
    at = np.minimum(np.searchsorted(table_keys, keys), len(table_keys) - 1)
    return at, table_keys[at] == keys


def _context(keys: np.ndarray) -> np.ndarray:
    return keys >> _UNIT


@dataclass
class Model:
    """Interpolated Kneser-Ney estimates of one language.

    ``levels`` go from single characters to the full order; each holds sorted
    n-grams with their discounted share, and sorted contexts with the weight that
    they leave to the level below.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    unseen: float

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray) -> Model:
        levels = []
        for order in range(ORDER, 0, -1):
            contexts, at = np.unique(_context(keys), return_inverse=True)
            totals = np.bincount(at, counts, len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            share = np.maximum(counts - DISCOUNT, 0) / totals[at]
            levels.append((keys, share, contexts, DISCOUNT * kinds / totals))
            # Below the top, an n-gram counts once for each character seen before it.
            lower = keys & np.uint64((1 << 16 * (order - 1)) - 1)
            if order > 1:
                keys, counts = _counted(lower, np.ones(len(lower)))
        return cls(levels[::-1], 1.0 / (len(levels[-1][0]) + 1000))

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Cost of each n-gram's last character, given those before it."""
        p = np.full(len(keys), self.unseen)
        for order, (grams, share, contexts, left) in enumerate(self.levels, 1):
            own = keys & np.uint64((1 << 16 * order) - 1)
            at, known = _lookup(contexts, _context(own))
            p *= np.where(known, left[at], 1.0)
            at, known = _lookup(grams, own)
            p += np.where(known, share[at], 0.0)
        return -np.log2(p)


class Identifier:
    """Costs of texts under each language's model."""

    def __init__(self, models: dict[str, Model]):
        self.languages = sorted(models)
        self.models = [models[k] for k in self.languages]
        self.rows = np.zeros((1024, len(models) + 1))
        self.memory = WordMemory(self._learn)

    def _learn(self, words: list[str]) -> range:
        """Store each word's bits under each model, and its number of letters."""
        at = len(self.memory)
        if at + len(words) > len(self.rows):
            grown = np.zeros((2 * (at + len(words)), self.rows.shape[1]))
            grown[:at] = self.rows[:at]
            self.rows = grown
        plain = [letters_only(w) for w in words]
        some = [i for i, w in enumerate(plain) if w]
        self.rows[at : at + len(words)] = 0
        if some:
            keys, starts = ngram_keys([plain[i] for i in some])
            where = at + np.array(some)
            distinct, back = np.unique(keys, return_inverse=True)
            for k, model in enumerate(self.models):
                self.rows[where, k] = np.add.reduceat(model.bits(distinct)[back], starts)
            self.rows[where, -1] = [len(plain[i]) for i in some]
        return range(at, at + len(words))

    def costs(self, texts: list[str]) -> Iterator[tuple[np.ndarray, int]]:
        """For each text, bits per letter under each language and the number of letters."""
        split = [words_of(t) for t in texts]
        self.memory.learn(chain.from_iterable(split))
        for words in split:
            at = np.fromiter(map(self.memory.__getitem__, words), np.int64, len(words))
            sums = self.rows[at].sum(axis=0)
            yield sums[:-1] / max(sums[-1], 1), int(sums[-1])


def ngram_counts(docs: DataFrame) -> DataFrame:
    """Count the n-grams of ``docs`` (text, lang) per language: lang, ngram, n.

    Every task adds up its own texts before anything is shuffled.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(chain.from_iterable(map(words_of, texts)))
                plain = [(p, n) for w, n in words.items() if (p := letters_only(w))]
                if plain:
                    keys, _ = ngram_keys([p for p, _ in plain])
                    weights = np.repeat([n for _, n in plain], [len(p) + 1 for p, _ in plain])
                    grams, n = _counted(keys, weights)
                    yield pd.DataFrame({"lang": lang, "ngram": grams.view(np.int64), "n": n.astype(np.int64)})

    counts = docs.where("text is not null and lang is not null").select("text", "lang")
    return counts.mapInPandas(run, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame) -> dict[str, Model]:
    """A model of each language of ``docs`` (text, lang). Rows without either teach nothing.

    All texts are counted, repeated ones each time, and all n-grams are kept. The
    counts that reach the driver are one per language and sequence of up to four
    letters, so they grow with the letters in use and not with the texts.
    """
    found = saved(ngram_counts(docs), "ngrams").toArrow()
    langs = found["lang"].to_pandas()
    keys, n = found["ngram"].to_numpy().view(np.uint64), found["n"].to_numpy().astype(float)
    return {
        lang: Model.fit(keys[at][order := np.argsort(keys[at])], n[at][order])
        for lang, at in langs.groupby(langs).indices.items()
    }


def identify(docs: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Predict the language of each row of ``docs`` (id, text).

    Returns ``id`` as it came, ``lang_pred`` (``und`` for a text that is null or
    has no letter, or if there is no model), ``score`` from 0 to 1, ``bits`` per
    letter (null for ``und``) and the number of ``letters``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)
    loaded: list[Identifier] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not loaded:
            loaded.append(Identifier(sent.value))
        who = loaded[0]
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            out = []
            for bits, letters in who.costs([text or "" for text in batch.column(1).to_pylist()]):
                if not letters or not who.languages:
                    out.append(("und", 0.0, None, letters))
                    continue
                best = int(bits.argmin())
                score = 1 / np.exp2((bits[best] - bits) * min(letters, EVIDENCE)).sum()
                out.append((who.languages[best], float(score), float(bits[best]), letters))
            columns = list(zip(*out, strict=True)) or [()] * 4
            kinds = [pa.string(), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["id", "lang_pred", "score", "bits", "letters"],
            )

    docs = docs.toDF("id", "text")
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, lang_pred string, score double, bits double, letters long")


def usual_costs(found: DataFrame) -> DataFrame:
    """What texts of each language cost: lang_pred, mean, deviation.

    ``found`` has lang, text_hash, lang_pred, bits and letters of labelled texts.
    Each distinct text counts once, however many copies there are, and only where
    label and prediction agree. The deviation is that of a text with one letter;
    a language with few texts takes it mostly from all languages.
    """
    texts = (
        found.where("lang = lang_pred")
        .groupBy("lang_pred", "text_hash")
        .agg(F.first("bits").alias("bits"), F.least(F.first("letters"), F.lit(STEADY)).alias("letters"))
    )
    sums = texts.groupBy("lang_pred").agg(
        F.count("*").alias("n"),
        (F.sum(F.col("bits") * F.col("letters")) / F.sum("letters")).alias("mean"),
        F.sum("letters").alias("s0"),
        F.sum(F.col("letters") * F.col("bits")).alias("s1"),
        F.sum(F.col("letters") * F.col("bits") ** 2).alias("s2"),
    )
    sums = sums.select("lang_pred", "n", "mean", F.greatest(F.lit(0.0), F.expr("s2 - s1 * s1 / s0")).alias("spread"))
    pooled = sums.agg((F.sum("spread") / F.sum("n")).alias("pooled"))
    deviation = F.sqrt((F.col("spread") + POOLED * F.col("pooled")) / (F.col("n") + POOLED))
    return sums.join(F.broadcast(pooled)).select("lang_pred", "mean", deviation.alias("deviation"))


def judged(found: DataFrame, usual: DataFrame) -> DataFrame:
    """``found`` with ``accepted``: whether a text costs about what texts of its language do.

    False for ``und``, and for languages of which no text was recognised.
    """
    excess = (F.col("bits") - F.col("mean")) * F.sqrt(F.least("letters", F.lit(STEADY)))
    accepted = F.coalesce(excess <= REJECT_AT * F.col("deviation") + 1e-9, F.lit(False))
    return (
        found.join(F.broadcast(usual), "lang_pred", "left").withColumn("accepted", accepted).drop("mean", "deviation")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known language.

    ``accepted`` is false for texts that are in none of the learned languages.
    """
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = train(docs.where(~held_out).select("text", "lang"))
    about = F.struct("doc_id", held_out.alias("held_out"), F.when(~held_out, F.col("lang")).alias("lang"), F.xxhash64("text").alias("text_hash"))
    found = saved(identify(docs.select(about, "text"), models), "languages")
    usual = usual_costs(found.select("id.lang", "id.text_hash", "lang_pred", "bits", "letters"))
    return judged(found, usual).select("id.doc_id", "id.held_out", "lang_pred", "score", "accepted")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that are in none of the languages that their ``lang`` column names."""
    models = train(docs.select("text", "lang"))
    labelled = docs.where("text is not null and lang is not null").select(F.struct("lang", F.xxhash64("text").alias("text_hash")), "text")
    usual = usual_costs(identify(labelled, models).select("id.*", "lang_pred", "bits", "letters"))
    found = identify(docs.select(F.struct("*"), "text"), models)
    return judged(found, saved(usual, "usual-costs")).where("accepted").select("id.*")
