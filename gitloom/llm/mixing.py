"""Mix documents so that their tokens meet target shares by source, language and topic.

Iterative proportional fitting: the tokens of each cell (source, language, topic)
are scaled to the target shares of one column after the other until all hold.
A token budget then says how often a cell's documents are taken on average: a
cell that needs more tokens than it has repeats its documents, so a rare class
never thins out the others. All steps are column expressions over one small
table of cells.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gitloom.llm.shared import saved, table

MARGINS = ("source", "lang", "topic")
ROUNDS = 8
#: A class with a share p of the tokens gets a target in proportion to p to this power:
#: below 1, large classes shrink and small ones grow.
FLATTEN = 0.9
#: Weights by class for some of MARGINS; the class None stands for null.
Targets = Mapping[str, Mapping[str | None, float]]


def topic(text: Column) -> Column:
    """What a text looks like: a listing, a notice in capitals, or short or long prose."""
    start = F.coalesce(text, F.lit(""))
    return (
        F.when(start.contains(" | "), "listing")
        .when(F.upper(start) == start, "notice")
        .when(F.length(start) < 2000, "short prose")
        .otherwise("long prose")
    )


def tokens(text: Column) -> Column:
    """A text's weight: about a token for every four characters, and one at least."""
    return F.greatest(F.length(F.coalesce(text, F.lit(""))) / 4, F.lit(1.0))


def ratio(part: Column, whole: Column) -> Column:
    """A quotient that is 0 where nothing is left to share."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def given_weight(margin: str, weights: Mapping[str | None, float]) -> Column:
    """The weight given to a row's class, 0 for a class without one."""
    named = [F.lit(x) for c, w in weights.items() if c is not None for x in (c, float(w))]
    known = F.create_map(*named)[F.col(margin)] if named else F.lit(None).cast("double")
    return F.when(F.col(margin).isNull(), float(weights.get(None, 0))).otherwise(F.coalesce(known, F.lit(0.0)))


def fitted_cells(
    cells: DataFrame,
    flatten: float = FLATTEN,
    rounds: int = ROUNDS,
    budget: float | None = None,
    targets: Targets | None = None,
) -> DataFrame:
    """Add ``weight``, ``factor`` and ``probability`` to ``cells``, which hold MARGINS and ``n`` tokens.

    ``weight`` is the cell's fitted share of the ``budget`` in tokens, by default
    as many as all cells have. ``factor`` is how often each of its documents is
    taken on average, ``probability`` the chance that it is taken at all. The
    shares of a margin's classes are in proportion to its weights in ``targets``, and
    a class without a weight is left out; for other margins they are the margin's own
    shares, flattened. Null classes are classes of their own.
    """
    targets = targets or {}
    if unknown := set(targets) - set(MARGINS):
        raise ValueError(f"no such margins: {sorted(unknown)}")
    total = F.sum("n").over(W.partitionBy())
    fitted = cells.withColumn("weight", F.col("n") / total)
    for margin in MARGINS:
        share = F.sum("weight").over(W.partitionBy(margin))
        raw = given_weight(margin, targets[margin]) if margin in targets else F.pow(share, F.lit(flatten))
        # Summed over a class's cells, the parts are the class's raw target.
        fitted = fitted.withColumn(f"raw_{margin}", raw).withColumn(
            f"part_{margin}", F.col(f"raw_{margin}") * F.col("weight") / share
        )
    for margin in MARGINS:
        fitted = fitted.withColumn(
            f"target_{margin}", ratio(F.col(f"raw_{margin}"), F.sum(f"part_{margin}").over(W.partitionBy()))
        )
    fitted = saved(fitted.select(*MARGINS, "n", "weight", *(f"target_{m}" for m in MARGINS)), "targets")
    for _ in range(rounds):
        for margin in MARGINS:
            now = F.sum("weight").over(W.partitionBy(margin))
            fitted = fitted.withColumn("weight", F.col("weight") * ratio(F.col(f"target_{margin}"), now))
    tokens_wanted = total if budget is None else F.lit(float(budget))
    share = ratio(F.col("weight"), F.sum("weight").over(W.partitionBy()))
    fitted = fitted.withColumn("factor", share * tokens_wanted / F.col("n"))
    return saved(fitted.withColumn("probability", F.least("factor", F.lit(1.0))), "fitted")


def mixed(
    docs: DataFrame,
    seed: int = 1,
    budget: float | None = None,
    targets: Targets | None = None,
    topics: Column | None = None,
) -> DataFrame:
    """Draw from ``docs`` (doc_id, text, lang, source) so that the tokens drawn meet the targets.

    Returns ``row`` (all columns as they came), ``tokens``, the margins' classes,
    ``probability``, ``drawn`` and ``copies``, the times that the row is taken:
    its cell's factor, rounded up or down by the draw. ``budget`` is the number
    of tokens to draw, by default as many as ``docs`` have; for ``targets`` see
    ``fitted_cells``. ``topics`` says what each document is about; without it the form
    of the text stands for the topic. The draw depends on ``seed`` and doc_id alone, or
    on the text of a row without an id, so it can be repeated.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        tokens(docs["text"]).alias("tokens"),
        docs["source"].alias("source"),
        docs["lang"].alias("lang"),
        (topic(docs["text"]) if topics is None else topics).alias("topic"),
    )
    cells = saved(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("n")), "cells")
    fitted = fitted_cells(cells, budget=budget, targets=targets).select(
        *(F.col(m).alias(f"cell_{m}") for m in MARGINS), "factor", "probability"
    )
    same = [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS]
    drawn_by = F.when(F.col("doc_id").isNull(), F.xxhash64("row.text")).otherwise(F.xxhash64("doc_id"))
    draw = F.pmod(F.xxhash64(F.lit(seed), drawn_by), F.lit(1 << 30)) / float(1 << 30)
    whole = F.floor("factor")
    copies = (whole + (draw < F.col("factor") - whole).cast("long")).cast("int")
    return rows.join(fitted, same).select(
        "row", "tokens", *MARGINS, "probability", (copies > 0).alias("drawn"), copies.alias("copies")
    )


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's chance to be part of the mixture, whether it is, and how often."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    return mixed(docs).select(
        F.col("row.doc_id").alias("doc_id"), *MARGINS, "tokens", "probability", "drawn", "copies"
    )


def drawn_documents(
    docs: DataFrame, budget: float | None = None, targets: Targets | None = None, topics: Column | None = None
) -> DataFrame:
    """The documents that the mixture takes, each as often as it is taken, all columns kept."""
    taken = mixed(docs, budget=budget, targets=targets, topics=topics).where("drawn")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
