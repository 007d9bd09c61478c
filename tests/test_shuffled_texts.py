"""Texts are the largest part of the tables: jobs shuffle them no more often than they have to."""

from __future__ import annotations

import re

from gitloom.operators import documents, renames, trees
from gitloom.plans import history
from gitloom.sources.tables import Tables


def plan_of(df) -> str:
    """The physical plan, which starts with what is done last."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_of_a_file_are_dealt_before_they_are_told_apart(spark, tiny):
    plan = plan_of(history.blame_lines(spark, tiny))
    assert plan.index("Generate explode(kept") < plan.index("Exchange")


def test_past_texts_are_searched_in_the_scan(spark, tiny):
    assert "LeftSemi" not in plan_of(history.find_string_in_history(spark, tiny))


def test_changed_files_are_nested_without_a_shuffle_by_text(spark, tiny):
    t = Tables(spark, tiny)
    nested = documents.commit_documents_with_files(t.git_commits, trees.commit_changes(t.git_commits, t.git_trees), t.git_blobs)
    assert not re.search(r"hashpartitioning\([^)]*text#", plan_of(nested))


def test_pieces_are_counted_where_their_blob_is(spark, tiny):
    blobs = Tables(spark, tiny).git_blobs
    pieces = renames.piece_counts(blobs, blobs.select("blob_id").distinct())
    assert not re.search(r"hashpartitioning\([^)]*piece#", plan_of(pieces))
