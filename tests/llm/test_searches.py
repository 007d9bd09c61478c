"""Fill-in-the-middle texts, the n-gram join and ranked search against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from gitloom.llm import fill_in_middle, ngram_join, packing, ranked_search, url_filters

LONG = " ".join(f"w{i % 977} Wort-{i}" for i in range(30_000))
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "word"), (904, LONG), (905, LONG), (905, LONG), (None, "no id here")]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# ---------------------------------------------------------------- fill in the middle

MARKED = [(910, "text with <S> in it"), (911, "naïve café — 数据 12 Straße"), (912, "<P"), (913, "<P" * 40 + "M>")]


def expected_output(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by the plain rule."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    a, b = sorted((a % (n + 1), b % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    docs = ODD + MARKED + [(i, f"Document {i}: <b>some</b> text\r\n" * (i % 7 + 1)) for i in range(80)]
    df = spark.createDataFrame(docs, "id long, text string").repartition(3)
    outputs = fill_in_middle.training_texts(df)
    expected = sorted(((i, *expected_output(i, t)) for i, t in docs), key=repr)
    assert rows(outputs) == expected
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}

    def sha(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    found = fill_in_middle.digests(fill_in_middle.restored_pieces(fill_in_middle.output_pieces(df)))
    assert rows(found) == sorted(
        ((i, *(e := expected_output(i, t))[:4], sha(e[4]), sha(t)) for i, t in docs), key=repr
    )


def test_fill_in_middle_of_nothing(spark):
    empty = spark.createDataFrame([], "id long, text string")
    assert fill_in_middle.training_texts(empty).isEmpty()
    assert fill_in_middle.digests(fill_in_middle.restored_pieces(fill_in_middle.output_pieces(empty))).isEmpty()


# ---------------------------------------------------------------- n-gram join


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1)))


def brute_components(docs, words, percent):
    """(id, n_shingles, component_id) by comparing all pairs."""
    sets = [shingles(t, words) for _, t in docs]
    label = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    first = {}
    for (i, _), x in zip(docs, label):
        first[x] = i if first.get(x) is None else first[x] if i is None else min(first[x], i)
    return sorted(((i, len(s), first[x]) for (i, _), s, x in zip(docs, sets, label)), key=repr)


def edited(words, rng, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def similar_docs():
    rng = random.Random(5)
    vocabulary = [f"Word{i}" for i in range(60)]
    passage = rng.choices(vocabulary, k=60)
    docs = []
    for _ in range(12):  # groups of near copies, chains of edits, and a passage that all share
        base = rng.choices(vocabulary, k=rng.choice((9, 11, 12, 40, 120, 300)))
        docs += [edited(base, rng, rng.randrange(4)) for _ in range(6)]
        docs.append(" ".join(passage + base))
        for _ in range(5):
            base = edited(base, rng, 1).split()
            docs.append(" ".join(base))
    docs += docs[:10]
    return [(i, t) for i, t in enumerate(docs)] + ODD


@pytest.mark.parametrize("words, percent, sets", [(3, 90, 256), (5, 80, 8), (1, 70, 8)])
def test_ngram_join(spark, similar_docs, monkeypatch, words, percent, sets):
    monkeypatch.setattr(ngram_join, "SETS", sets)
    df = spark.createDataFrame(similar_docs, "id long, text string")
    assert rows(ngram_join.linked_documents(df, words, percent)) == brute_components(similar_docs, words, percent)


def test_tree_links_connect_what_is_similar():
    rng = np.random.default_rng(3)
    for percent in (60, 80, 90):
        base = rng.permutation(60)
        sets = [np.sort(rng.choice(base, rng.integers(30, 60), replace=False)) for _ in range(60)]
        sets += [np.delete(s, rng.integers(0, len(s), 2)) for s in sets[:30]]
        frame = pd.DataFrame(
            {"number": range(90), "label": range(90), "size": [len(s) for s in sets], "path": [s.astype(np.int64) for s in sets]}
        )
        links = ngram_join.tree_links(frame, frame, percent)

        def groups(pairs):
            label = list(range(90))
            for a, b in pairs:
                label = [label[a] if x == label[b] else x for x in label]
            return {frozenset(i for i in range(90) if label[i] == x) for x in label}

        alike = [
            (a, b)
            for a in range(90)
            for b in range(a)
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))
        ]
        assert groups(links.itertuples(index=False)) == groups(alike)
        assert len(links) < 90


def test_ngram_join_of_nothing(spark):
    assert ngram_join.linked_documents(spark.createDataFrame([], "id long, text string")).isEmpty()


# ---------------------------------------------------------------- ranked search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def brute_ranks(docs, items, k=10):
    def words(text):
        return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in held:
            m = 100 - 75 + (75 * sum(c.values()) * n_docs) // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in words(text)
                if c[t]
            )
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("at_once, a_pass", [(50_000, 100_000), (7, 12)])
def test_ranked_search(spark, monkeypatch, at_once, a_pass):
    monkeypatch.setattr(ranked_search, "DOCUMENTS_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "TERMS_A_PASS", a_pass)
    rng = random.Random(11)
    words = ["the", "Of", "naïve", "x1", "数据", "ÄB", "rare", "snake_case", "don't"] + [f"t{i}" for i in range(30)]
    docs = ODD + [(i, " ".join(rng.choices(words, k=rng.choice((1, 5, 5, 5, 40))))) for i in range(300)]
    docs += [(i + 1000, docs[20][1]) for i in range(30)]  # more equal scores than ranks
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(20)]
    items += [(100, docs[20][1]), (100, docs[20][1]), (101, None), (102, ""), (103, "unheard"), (104, "the the the rare")]
    found = ranked_search.ranked(
        spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert rows(found) == brute_ranks(docs, items)


def test_ranked_search_of_nothing(spark):
    none = spark.createDataFrame([], "id long, text string")
    some = spark.createDataFrame([(1, "text")], "id long, text string")
    assert ranked_search.ranked(none, some).isEmpty()
    assert ranked_search.ranked(some, none).isEmpty()


# ---------------------------------------------------------------- very long input


def test_packing_takes_very_long_white_space(spark):
    from tokenizers import Tokenizer

    text = "some words" + " " * 2_000_000 + "then\n\nmore"
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.token_pieces(spark.createDataFrame([(1, text)], "id long, text string"), folder).orderBy("piece").collect()
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows])
    expected = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert ids.tolist() == [*expected, 2]


def test_url_filters_take_very_deep_paths(spark):
    deep = "https://deep.example.net/" + "/".join(f"d{'abc'[i % 3]}" for i in range(100_000))
    urls = [(1, deep), (2, deep + "/x"), (3, "https://deep.example.net/da"), (4, None)]
    found = url_filters.judge_urls(spark.createDataFrame(urls, "page_id long, url string")).select("page_id", "verdict")
    assert sorted(map(tuple, found.collect())) == [(i, "allow") for i in (1, 2, 3, 4)]
