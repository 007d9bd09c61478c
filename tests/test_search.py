"""Searches answer each query once, and ranges take whole instants."""

from __future__ import annotations

from datetime import datetime

import pytest

from builders import commit, hexid, write_tables
from gitloom.operators import documents
from gitloom.plans import search as jobs

REPO = hexid("repo")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(REPO, "1", "fn is_empty() {}"), (REPO, "2", "empty"), (REPO, "3", None)]
    return spark.createDataFrame(rows, "repo_id string, id string, text string")


def test_a_range_that_starts_within_a_second_leaves_that_second_out(spark):
    commits = [commit(REPO, hexid(str(t)), [], t=t) for t in (10, 11, 12)]
    root = write_tables(spark, {"git_commits": [*commits, commits[1]]})
    lo, hi = datetime(1970, 1, 1, 0, 0, 10, 500_000), datetime(1970, 1, 1, 0, 0, 11, 900_000)
    assert [r["commit_id"] for r in jobs.date_range_search(spark, root, lo, hi).collect()] == [hexid("11")]


def test_a_blob_in_many_places_is_dealt_over_parts(spark, monkeypatch):
    monkeypatch.setattr(documents, "ROWS_TO_A_TEXT", 10)
    paths = [("r", f"p{i}", "common" if i % 4 else f"own{i}") for i in range(200)]
    files = spark.createDataFrame(paths, "repo_id string, path string, object_id string")
    blobs = [(b, bytearray(f"text of {b}".encode())) for b in {p[2] for p in paths}] * 2
    found = documents.with_text(files, spark.createDataFrame(blobs, "blob_id string, content binary"))
    assert found.columns == ["object_id", "repo_id", "path", "text"]
    assert sorted(tuple(r) for r in found.collect()) == sorted((b, r, p, f"text of {b}") for r, p, b in paths)


def test_the_stored_index_answers_like_the_documents(spark, tiny, tmp_path):
    store = str(tmp_path / "store")
    jobs.search_index(spark, tiny, out_root=store)
    for ask in (
        lambda where: jobs.ngram_match(spark, tiny, index_root=where),
        lambda where: jobs.ngram_match(spark, tiny, ["index", "no such text"], field="path", mode="all", index_root=where),
        lambda where: jobs.ngram_match(spark, tiny, ["Merge branch"], "commit", "message", "all", index_root=where),
        lambda where: jobs.ranked_search(spark, tiny, index_root=where),
        lambda where: jobs.find_string(spark, tiny, index_root=where),
    ):
        stored, scanned = ask(store), ask(None)
        assert stored.columns == scanned.columns
        rows = [sorted(map(tuple, found.collect())) for found in (stored, scanned)]
        assert rows[0] == rows[1]
