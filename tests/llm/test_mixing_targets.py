"""Mixtures with given target weights, against fitting by hand."""

from __future__ import annotations

from collections import defaultdict

import pytest
from gitloom.llm import mixing
from pyspark.sql import functions as F

CELLS = {
    ("web", "en", "a"): 600.0,
    ("web", "de", "b"): 300.0,
    ("books", "en", "b"): 80.0,
    ("books", None, "a"): 15.0,
    (None, "de", "a"): 5.0,
    ("spam", "en", "a"): 400.0,
}
TARGETS = {"source": {"web": 2, "books": 1, None: 1}, "lang": {"en": 1, "de": 1, None: 0.5, "fr": 9}}


def fitted_by_hand(rounds: int) -> dict[tuple, float]:
    total = sum(CELLS.values())
    weight = {cell: n / total for cell, n in CELLS.items()}
    wanted = []
    for i, margin in enumerate(mixing.MARGINS):
        shares: dict = defaultdict(float)
        for cell, n in CELLS.items():
            shares[cell[i]] += n / total
        raw = {c: TARGETS[margin].get(c, 0) if margin in TARGETS else s**mixing.FLATTEN for c, s in shares.items()}
        wanted.append({c: w / sum(raw.values()) for c, w in raw.items()})
    for _ in range(rounds):
        for i, target in enumerate(wanted):
            now: dict = defaultdict(float)
            for cell, w in weight.items():
                now[cell[i]] += w
            weight = {c: w * target[c[i]] / now[c[i]] if now[c[i]] else 0.0 for c, w in weight.items()}
    return {c: w / sum(weight.values()) * total for c, w in weight.items()}


def test_given_weights_are_met(spark):
    cells = spark.createDataFrame([(*c, n) for c, n in CELLS.items()], "source string, lang string, topic string, n double")
    got = {(r.source, r.lang, r.topic): r.factor * r.n for r in mixing.fitted_cells(cells, rounds=30, targets=TARGETS).collect()}
    assert got == pytest.approx(fitted_by_hand(30))
    assert got["spam", "en", "a"] == 0
    nothing = mixing.fitted_cells(cells, targets={"source": {"nowhere": 1}}).agg(F.sum("factor")).first()[0]
    assert nothing == 0
    with pytest.raises(ValueError, match="colour"):
        mixing.fitted_cells(cells, targets={"colour": {}})


def test_documents_follow_weights_and_given_topics(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"),
        F.lit("four words of text").alias("text"),
        F.lit("en").alias("lang"),
        F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"),
        (F.col("id") % 2).cast("string").alias("about"),
    )
    drawn = mixing.drawn_documents(docs, targets={"source": {"rare": 1, "common": 1}, "topic": {"0": 3, "1": 1}}, topics=docs["about"])
    assert drawn.columns == docs.columns
    n = {tuple(r[:2]): r["count"] for r in drawn.groupBy("source", "about").count().collect()}
    # All rare documents are about topic 0, so the rest of it comes from common ones.
    assert n["rare", "0"] == pytest.approx(2000, rel=0.05)
    assert n["common", "0"] == pytest.approx(1000, rel=0.1) and n["common", "1"] == pytest.approx(1000, rel=0.1)
