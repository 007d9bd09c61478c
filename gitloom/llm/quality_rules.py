"""Quality rules for documents: plain measures of junk, and a comparison with trusted text.

The comparison asks whether a text's words and word pairs are rather those of
trusted documents or those of the corpus at large. Both are multinomials over
hashed n-grams; a document's score is the mean log-likelihood ratio of its
n-grams. Everything is column expressions: a text is never sent to another task,
and the two counting tables hold one number per bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.llm.shared import saved, table
from gitloom.operators.sieve import sieved

#: Both counting tables have so many buckets; the weights are a constant of this length.
BUCKETS = 1 << 15
#: Counts added to a bucket on both sides, so that rare n-grams say little.
SMOOTHING = 20.0
#: Lowest mean log-likelihood ratio of a document that is kept.
LEAST_RATIO = -0.1
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8

SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The text's words between spaces and line ends; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def grams(hashes: Column) -> Column:
    """Buckets of the single words and of the neighbouring pairs."""
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(
        hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int")
    )
    return F.concat(single, pairs)


def gram_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(bucket, weight) for every bucket, from ``docs`` (id, text) and ids of ``trusted`` documents.

    Counts cover every text, and every trusted document is learned from.
    """
    known = trusted.toDF("trusted_id").distinct()
    docs = sieved(docs.toDF("id", "text"), "id", known)
    # Only texts that may be trusted are shuffled, to be told apart exactly.
    asked = docs.where("possible").join(known.hint("merge"), F.col("id") == F.col("trusted_id"), "left")
    docs = asked.unionByName(docs.where("not possible").withColumn("trusted_id", F.lit(None)))
    hashed = let(F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)), grams)
    counts = (
        docs.select(F.col("trusted_id").isNotNull().cast("long").alias("good"), F.explode(hashed).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("all"), F.sum("good").alias("good"))
    )
    counts = saved(counts, "gram-counts")
    total, good = counts.agg(F.sum("all"), F.sum("good")).first()
    expected = F.col("all") * ((good or 0) / (total or 1))
    weight = F.log((F.col("good") + SMOOTHING) / (expected + SMOOTHING))
    return counts.select("bucket", weight.alias("weight"))


def weight_array(weights: DataFrame) -> Column:
    """All weights in the order of their buckets, as one constant; 0 where there is no count."""
    known = dict(weights.collect())
    return F.split(F.lit(",".join(f"{known.get(b, 0):.3f}" for b in range(BUCKETS))), ",").cast("array<float>")


def repeated_words(hashes: Column) -> Column:
    """Words inside a window of eight that occurs again in the text."""
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))),
    )

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            placed,
            lambda s: F.filter(
                s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"])
            ),
        )
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["i"])),
            start,
            lambda a, p: F.struct(
                (p + WINDOW).alias("end"), (a["n"] + p + WINDOW - F.greatest(p, a["end"])).alias("n")
            ),
            lambda a: a["n"],
        )

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def quality(text: Column, weights: Column) -> Column:
    """All measures of a text and the two decisions, as one struct.

    ``base_failed``: under 20 words, or over 30 % of them in repeated windows.
    ``kept``: not base_failed, and its mean ratio is at least ``LEAST_RATIO``.
    Null and blank texts have no words and fail.
    """
    text = F.coalesce(text, F.lit(""))

    def measured(words: Column, hashes: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
        n = F.size(words)
        mean = let(
            grams(hashes),
            lambda g: F.aggregate(g, F.lit(0.0), lambda total, b: total + F.get(weights, b)) / F.size(g),
        )
        return F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(hashes).cast("long").alias("n_repeat_words"),
            F.when(n > 0, mean).otherwise(0.0).alias("ratio"),
        )

    measures = let(
        words_of(text), lambda words: let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: measured(words, h))
    )

    def decided(m: Column) -> Column:
        failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio")
        return F.struct(
            *(m[k].alias(k) for k in names),
            failed.alias("base_failed"),
            (~failed & (m["ratio"] >= LEAST_RATIO)).alias("kept"),
        )

    return let(measures, decided)


def trusted_weights(spark: SparkSession, sf_dir: str, docs: DataFrame) -> Column:
    """Weights learned from documents labelled as good and not toxic."""
    good = table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return weight_array(gram_weights(docs.select("doc_id", "text"), good))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, sf_dir, "documents")
    weights = trusted_weights(spark, sf_dir, docs)
    return docs.select("doc_id", quality(F.col("text"), weights).alias("q")).select("doc_id", "q.*")


def good_documents(docs: DataFrame, weights: Column) -> DataFrame:
    """``docs`` without those that the rules reject, all columns kept."""
    return docs.where(quality(docs["text"], weights)["kept"])
