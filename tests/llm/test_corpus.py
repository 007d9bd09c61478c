"""The corpus operators on small tables, against brute force, with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gitloom.llm import (
    language_id,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
    url_filters,
)
from gitloom.operators.sieve import sieved

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = {"en": "the of and in that is was for with her this have from", "de": "der die und das nicht ein ist zu auch im sich"}
SCHEMA = "doc_id long, text string, lang string, source string, slot int, shard int, node string"


def made_up(lang: str, n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(WORDS[lang].split(), k=rng.choice((1, 1, 2)))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = made_up("en", 5000, 1)
    plain = [(i, made_up(lang, 60 + i, i), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 20)]
    near = plain[4][1].split(" ")
    near[10] = "changed"
    odd = [
        (100, None, "en", None),
        (101, "", None, "s0"),
        (102, " \n\t ", "de", "s1"),
        (103, "word", "en", "s1"),
        (104, long, "en", "s0"),
        (105, long, "en", "s0"),
        (105, long, "en", "s0"),
        (106, " ".join(near), None, "s2"),
        (107, "12 34 !! ''", "en", "s2"),
        (108, "<|endoftext|> naïve don't é", "en", "s2"),
    ]
    return [(*r, 7, 8, "extra") for r in plain + odd]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, nothing, rows):
    sets = [set(near_dedup.shingle_hashes(r[1], 2).tolist()) for r in rows]
    group = {i: i for i in range(len(rows))}
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    ids = [r[0] for r in rows]
    expected = sorted((ids[i], len(sets[i]), ids[group[i]]) for i in range(len(rows)))
    found = near_dedup.near_duplicates(docs.select("doc_id", "text"), words=2).collect()
    assert sorted((r["id"], r["n_shingles"], r["component_id"]) for r in found) == expected
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in found)
    assert near_dedup.drop_near_duplicates(nothing).columns == nothing.columns
    assert near_dedup.near_duplicates(nothing.select("doc_id", "text")).isEmpty()


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three, four = (made_up("en", 80, seed) for seed in range(4))
    table = [(2, one), (1, one), (2, two), (3, three), (3, three), (None, four), (None, four), (None, one), (4, None)]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(table, "doc_id long, text string")).collect()
    expected = [(1, one), (2, two), (3, three), (None, four), (4, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_links_that_miss_the_centre_are_found(spark):
    """Two copies with the same changes are alike, though neither is like the original."""
    import pandas as pd

    changed = np.arange(1000, 1030)
    a = pd.DataFrame({"node": [b"a"], "label": [b"a"], "size": [100], "differing": [changed]})
    b = pd.DataFrame(
        {"node": [b"b", b"c"], "label": [b"b", b"c"], "size": [100, 100], "differing": [changed[:-2], changed[:3]]}
    )
    assert near_dedup.links_between(a, b, 80).values.tolist() == [[b"a", b"b"]]


def test_packing_keeps_every_token(docs, nothing, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    found = packing.packed_documents(docs, TOKENIZERS).toPandas()
    expected = sorted(
        (r[0], zlib.crc32(np.array(ids[a : a + n], "<u4").tobytes()))
        for r in rows
        for ids in [[*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]]
        for a, n in _pieces(len(ids))
    )
    assert sorted(zip(found["doc_id"], found["ids_crc32"], strict=True)) == expected
    for _, one in found.sort_values("offset").groupby("sequence_id"):
        assert one["length"].sum() <= packing.SEQUENCE
        assert one["offset"].tolist() == (one["length"].cumsum() - one["length"]).tolist()
    assert found["sequence_id"].nunique() <= math.ceil(found["length"].sum() / packing.SEQUENCE) + 1
    assert packing.packed_documents(nothing, TOKENIZERS).isEmpty()


def test_sequences_hold_the_tokens_of_their_documents(docs, rows):
    encode = packing.encoder(TOKENIZERS).encode
    texts = {r[0]: np.array([*encode(r[1] or "", allowed_special="all"), 2], "<u4") for r in rows}
    found = packing.training_sequences(docs, TOKENIZERS).collect()
    held = 0
    for sequence in found:
        ids = np.frombuffer(sequence["ids"], "<u4")
        pieces = [texts[p["doc_id"]][p["start"] : p["start"] + p["length"]] for p in sequence["pieces"]]
        assert len(ids) <= packing.SEQUENCE and ids.tolist() == np.concatenate(pieces).tolist()
        held += len(ids)
    assert held == sum(len(texts[r[0]]) for r in rows)


def _pieces(n: int) -> list[tuple[int, int]]:
    first = n % packing.SEQUENCE or packing.SEQUENCE
    starts = [0, *range(first, n, packing.SEQUENCE)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n], strict=True)]


def test_crossover_loses_no_item():
    rng = random.Random(3)
    lengths = [rng.randint(1, 60) for _ in range(300)]
    one, two = (packing.evolve(lengths, 100, seed, children=0) for seed in (1, 2))
    child = packing.crossover(one, two, lengths, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(300))
    assert max(sum(lengths[i] for i in b) for b in child) <= 100


def test_token_counts_equal_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    count = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    expected = sorted((r[0], len((r[1] or "").encode()), count(r[1])) for r in rows)
    found = token_counts.token_counts(docs.select("doc_id", "text"), path).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in found) == expected
    transducer = token_counts.Transducer(path)
    for text in ("It's ΟΔΟΣ\tİx a\x1cb  ²x", "one\n two", "x" * 50, ""):
        assert {transducer.count(text, chunk) for chunk in (1, 3, 1000)} == {count(text)}


def test_languages(docs, nothing):
    models = language_id.train(docs.select("text", "lang"))
    found = {r["id"]: r for r in language_id.identify(docs.select("doc_id", "text"), models).collect()}
    assert [found[i]["lang_pred"] for i in range(40)] == ["en", "de"] * 20
    assert [found[i]["lang_pred"] for i in (100, 101, 102, 107)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in found.values())
    kept = language_id.in_known_language(docs)
    assert kept.columns == docs.columns
    assert set(range(40)) <= {r["doc_id"] for r in kept.collect()}
    assert language_id.in_known_language(nothing).isEmpty()


def test_texts_in_an_unknown_language_are_rejected(spark):
    """Made-up texts; those without a label teach nothing, and one language has a single text."""
    words = "qu'il où être très ça après même déjà voilà français élève".split()
    rng = random.Random(4)
    foreign = [(i, " ".join(rng.choices(words, k=60)), None) for i in range(20)]
    known = [(100 + i, made_up(lang, 60, i), lang) for i, lang in enumerate(["en", "de"] * 60)]
    copies = [(300 + i, known[0][1], "en") for i in range(200)]
    rare = [(600, "один два три четыре пять " * 5, "ru")]
    table = spark.createDataFrame([*foreign, *known, *copies, *rare], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in language_id.in_known_language(table).collect()}
    assert kept == {i for i, *_ in [*known, *copies, *rare]}


def test_more_text_never_makes_a_model_forget_letters(spark):
    """A rare letter stays known however much ordinary text there is beside it."""
    table = spark.createDataFrame([("the of and " * 400_000, "en"), ("ñandú", "en")], "text string, lang string")
    keys, starts = language_id.ngram_keys(["ñ", "ж"])
    met, unmet = language_id.train(table)["en"].bits(keys)[starts]
    assert met < unmet - 1


def test_kneser_ney_sums_to_one():
    keys, _ = language_id.ngram_keys(["abab", "abba"])
    model = language_id.Model.fit(*language_id._counted(keys, np.ones(len(keys))))
    context, _ = language_id.ngram_keys(["ab"])
    next_ = np.array([ord(c) for c in "ab\1"], np.uint64) | (context[2] >> np.uint64(16) << np.uint64(16))
    assert 0.5 < (2.0 ** -model.bits(next_)).sum() <= 1.0001


def test_quality_measures(docs, nothing, rows):
    repeated = "a b c d e f g h " * 3
    text = f"{repeated}\nsame ## line\nsame ## line\n \n \n" + made_up("en", 100, 9)
    extra = docs.limit(0).sparkSession.createDataFrame([(1, text)], "doc_id long, text string")
    weights = quality_rules.weight_array(quality_rules.gram_weights(docs.select("doc_id", "text"), docs.select("doc_id")))
    got = extra.select(quality_rules.quality(F.col("text"), weights).alias("q")).select("q.*").first()
    assert (got["n_words"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (130, 4, 1, 24)
    assert got["word_chars"] == len("".join(text.split())) and not got["base_failed"]
    kept = quality_rules.good_documents(docs, weights)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(40)) | {104, 105, 106}
    assert quality_rules.gram_weights(nothing.select("doc_id", "text"), nothing.select("doc_id")).isEmpty()


def test_every_trusted_document_is_learned_from(spark):
    docs = spark.range(20_200).select("id", F.format_string("word%d", F.col("id") % 7).alias("text"))
    weights = quality_rules.gram_weights(docs, docs.select("id"))
    # All documents are trusted, so no word is more common in trusted ones.
    assert {r["weight"] for r in weights.collect()} == {0.0}


def test_a_sieve_loses_no_id_and_few_others_pass(spark):
    rows = spark.range(20_000).union(spark.sql("select cast(null as long)"))
    ids = spark.range(0, 20_000, 10).select(F.col("id").cast("int"))
    passed = [r.id for r in sieved(rows, "id", ids).where("possible").collect()]
    assert {i for i in passed if i is not None} >= set(range(0, 20_000, 10)) and None not in passed
    assert len(passed) < 2_000 + 18_000 / 14
    assert sieved(rows, "id", ids.limit(0)).where("not possible").count() == 20_001


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.standard_normal(6).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 330)}
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, float("nan")] * 3), (903, [float("inf")] * 6), (904, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "id long, vector array<double>")
    found = neighbours.nearest_neighbours(table, F.col("id") % 100 == 0).collect()
    hits = 0
    for query in (0, 100, 200, 300):
        far = {i: math.dist(vectors[query], v) for i, v in vectors.items() if i != query}
        expected = sorted(far, key=lambda i: (far[i], i))[:10]
        mine = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert len(mine) == 10
        hits += len(set(mine) & set(expected))
    assert hits >= 36 and len(found) == 40
    assert neighbours.nearest_neighbours(table.limit(0), F.col("id") > 0).isEmpty()


def test_few_clustered_vectors_are_measured(monkeypatch):
    """Forty clusters in 64 dimensions: most vectors are ruled out by their projections."""
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((40, 64))
    vectors = np.repeat(centres, 100, axis=0) + 0.3 * rng.standard_normal((4000, 64))
    measured, exact = [], neighbours.distances
    monkeypatch.setattr(neighbours, "distances", lambda rows, v: measured.append(len(rows)) or exact(rows, v))
    searched, hits = neighbours.Searched(np.arange(4000), vectors), 0
    for query in range(0, 4000, 40):
        found, _ = searched.nearest(query, vectors[query], np.inf, 10)
        far = exact(vectors, vectors[query])
        far[query] = np.inf
        hits += len(set(found) & set(np.argsort(far)[:10]))
    assert hits >= 900 and sum(measured) < 0.2 * 4000 * 100


def test_cells_hold_the_points_near_them():
    points = np.random.default_rng(9).standard_normal((2000, neighbours.PROJECTED))
    points[:600] = points[0]
    cells = neighbours.Cells(points[::2], 30)
    mine = cells.of(points)
    assert len(set(mine)) > 10
    for point in points[::100]:
        within = ((points - point) ** 2).sum(axis=1) <= 6
        assert set(mine[within]) <= set(cells.near(point, 6)) < set(range(len(cells.low)))


def test_mixture_meets_its_targets(docs, nothing):
    sizes = iter((50.0, 5.0, 15.0, 10.0, 10.0, 4.0, 4.0, 2.0))
    cells = docs.sparkSession.createDataFrame(
        [(a, b, c, next(sizes)) for a in ("a", None) for b in ("x", "y") for c in ("p", "q")],
        "source string, lang string, topic string, n double",
    )
    fitted = mixing.fitted_cells(cells, flatten=0.5, rounds=8).toPandas()
    shares = fitted.groupby("lang")["weight"].sum()
    assert len(fitted) == 8 and shares["x"] / shares["y"] == pytest.approx(math.sqrt(69 / 31), rel=0.05)
    assert fitted["probability"].max() == pytest.approx(1)
    drawn = mixing.drawn_documents(docs)
    assert drawn.columns == docs.columns and 0 < drawn.distinct().count() <= docs.distinct().count()
    assert drawn.count() == mixing.mixed(docs).agg(F.sum("copies")).first()[0]
    assert mixing.drawn_documents(nothing).isEmpty()


def test_a_rare_class_does_not_thin_out_the_mixture(spark):
    many = [(i, made_up("en", 60, i), "en", f"s{i % 2}") for i in range(400)]
    table = spark.createDataFrame([*many, (400, "a rare one", "xx", "own")], "doc_id long, text string, lang string, source string")
    size = F.sum(mixing.tokens(F.col("text")))
    whole = table.agg(size).first()[0]
    drawn = mixing.drawn_documents(table)
    assert drawn.agg(size).first()[0] == pytest.approx(whole, rel=0.1)
    assert drawn.where("doc_id = 400").count() >= 1
    assert mixing.drawn_documents(table, whole / 4).agg(size).first()[0] == pytest.approx(whole / 4, rel=0.25)


def test_shards_are_even_and_whole(docs, nothing, rows):
    found = sharding.reshard(docs, F.pmod("doc_id", F.lit(3)), shards=4).select("row.doc_id", "shard", "slot").toPandas()
    assert sorted(found["doc_id"]) == sorted(r[0] for r in rows)
    for _, one in found.groupby("shard"):
        assert sorted(one["slot"]) == list(range(len(one)))
    assert sharding.reshard(nothing, F.lit(0)).isEmpty()


def test_equal_texts_share_a_shard(spark):
    """One text fills more than a shard and must be parted; all others stay whole."""
    texts = [made_up("en", 30 + i % 50, i % 200) for i in range(1000)]
    hot = "one text in many copies " * 10
    table = spark.createDataFrame([*enumerate([*texts, *[hot] * 600, *[None, ""] * 5])], "doc_id long, text string")
    dealt = sharding.reshard(table, F.pmod("doc_id", F.lit(5)), shards=4).select("row.*", "old", "shard").toPandas()
    dealt["text"] = dealt["text"].fillna("")
    assert len(dealt) == 1610
    assert (dealt[dealt["text"] != hot].groupby("text")["shard"].nunique() == 1).all()
    sizes = (dealt["text"].str.len() + 1).groupby(dealt["shard"]).sum()
    assert len(sizes) == 4 and sizes.max() < 1.02 * sizes.min()


def test_only_changed_shards_are_written(spark, tmp_path):
    """Shards 0 and 1 are full; what shard 3 has too much goes to shard 2."""
    at = [0] * 100 + [1] * 100 + [2] * 50 + [3] * 150
    table = spark.createDataFrame([(i, f"text {i:04}", k) for i, k in enumerate(at)], "doc_id long, text string, k int")
    dealt = sharding.reshard(table, F.col("k"), shards=4)
    moved = dealt.where("old <> shard").count()
    assert 40 <= moved <= 60
    path = str(tmp_path / "shards")
    written = sharding.write_shards(dealt, path)
    assert set(written) >= {2, 3} and spark.read.parquet(path).count() == dealt.where(F.col("shard").isin(written)).count()


def test_flow_moves_the_least():
    cost = [[int(i != j) for j in range(3)] for i in range(3)]
    flow = sharding.least_cost_flow([90, 30, 0], [40, 40, 40], cost)
    assert [sum(f) for f in flow] == [90, 30, 0] and [sum(c) for c in zip(*flow, strict=True)] == [40, 40, 40]
    assert sum(flow[i][j] * cost[i][j] for i in range(3) for j in range(3)) == 50


def test_addresses(spark):
    urls = {
        "http://A.Example.org/es/1?x=1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://notexample.com/fr/": ("notexample.com", "/fr/", "com/fr/", "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    spam = [f"http://spam.com/{folder}/{i}" for folder in ("de", "de", "de", "en") for i in range(40)]
    table = spark.createDataFrame(list(enumerate([*urls, *spam])), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filters.judge_urls(table).collect()}
    for i, expected in enumerate(urls.values()):
        assert tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) == expected
    assert found[len(urls) + 159]["verdict"] == "block"
    assert url_filters.judge_urls(table.limit(0)).isEmpty()


def test_templates_are_judged_by_their_own_pages(spark):
    """Made-up pages: on hosts without a rule, and beside folders that a rule blocks."""
    good, poor = (f"<p>{text}</p>" for text in (made_up("en", 80, 1), "$ " * 80))
    folders = {
        "http://a.net/x/y/z/good/w": (good, "allow"),
        "http://a.net/x/y/z/good/v": (poor, "block"),
        "http://a.net/x/poor": (poor, "block"),
        "http://b.com/de": (poor, "block"),
        "http://b.com/de/more": (poor, "block"),
        "http://b.com/en": (good, "allow"),
    }
    pages = [(f"{folder}/{i}", html, verdict) for folder, (html, verdict) in folders.items() for i in range(40)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string, expected string")
    found = {r["page_id"]: r["verdict"] for r in url_filters.judge_urls(table).collect()}
    assert [found[i] for i in range(len(pages))] == [p[2] for p in pages]


def test_classifier_finds_junk_without_labels(spark, nothing):
    clean = [(i, made_up("en", 80, i)) for i in range(200)]
    junk = [(200 + i, " ".join(w + "***" for w in made_up("en", 80, i).split())) for i in range(20)]
    junk += [(220 + i, " | ".join(made_up("de", 80, i).upper().split())) for i in range(20)]
    table = spark.createDataFrame([*clean, *junk, (500, None), (501, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["kept"] for r in quality_classifier.classify(table).collect()}
    assert all(found[i] for i in range(200)) and not any(found[i] for i in [*range(200, 240), 500, 501])
    assert quality_classifier.classify(nothing.select("doc_id", "text")).isEmpty()


def test_classifier_finds_abuse_in_ordinary_prose(spark):
    """Made-up insults, one to a text that is otherwise clean; a third of the texts have no label."""
    insults = ["zorgface", "blimphead", "snotwit"]
    texts = [made_up("en", 80, i).split() for i in range(600)]
    for i in range(0, 600, 10):
        texts[i][i % 80] = insults[i // 10 % 3].capitalize() + "!"
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in quality_classifier.classify(table, known).where("kept").collect()}
    assert kept == {i for i in range(600) if i % 10}
