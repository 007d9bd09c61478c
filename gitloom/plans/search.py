"""Search jobs: the n-gram index, matching, literal and ranked search, exact and date filters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.checkpoints import cut, work_dir
from gitloom.operators import documents as docs
from gitloom.operators import graph, lines, postings, search, trees
from gitloom.operators import history as hist
from gitloom.plans.documents import file_documents_with_change_dates
from gitloom.plans.indexing import index_grams, winning_files
from gitloom.sources import stored_index
from gitloom.sources.tables import Tables

# Queries asked when no others are given: identifiers, prose with accents, a
# gram-less string and a mixed-case name.
DEFAULT_QUERIES = ("is_empty", "naïve café", "sync_fetch", "BatchFetchMerge", "{ }")
DEFAULT_MESSAGE_QUERIES = ("Merge branch", "Fix index", "naïve café", "Revert", "}")
DEFAULT_INDEX_QUERIES = ("parse_token", "Merge branch", "café")
DEFAULT_PATTERNS = (r"fn [a-z_]*index[a-z_]*\(&self", r"^#.*before (cache|shard)", r"^import [a-z]+\.[a-z]+$")
DEFAULT_TERM_FIELD = "author.email"
DEFAULT_TERMS = ("ci-bot@build.example.invalid", "saomve.joquten@example.net", "CI-Bot@build.example.invalid")
DEFAULT_LO = datetime(2015, 1, 1, tzinfo=timezone.utc)
DEFAULT_HI = datetime(2016, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
DEFAULT_CHANGED_FROM = DEFAULT_LO
DEFAULT_CHANGED_TO = datetime(2019, 1, 1, tzinfo=timezone.utc)
DEFAULT_K = 10


def file_store(t: Tables) -> DataFrame:
    """The winning file documents: (repo_id, id, path, branch, text, changed_commit_id)."""
    return docs.winning_file_documents(t.tracked_branches, t.remote_refs, t.git_commits, t.git_trees, t.git_blobs)


def build_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings of file text and path and commit messages, with tf, field length and df."""
    t = Tables(spark, root)
    commits = graph.distinct_commits(t.git_commits).select("repo_id", F.col("commit_id").alias("id"), "message")
    return search.build_postings(file_store(t), commits)


def build_change_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings of file keywords and of the path, text and keywords of the files that commits changed."""
    t = Tables(spark, root)
    changes = cut(postings.changed_files(trees.commit_parent_pairs(t.git_commits), t.git_trees))
    files = postings.file_texts(file_store(t), fields=("keywords",))
    return search.postings_of(files.unionByName(postings.change_texts(changes, t.git_blobs)))


def search_index(
    spark: SparkSession,
    root: str,
    queries: Sequence[str] = DEFAULT_INDEX_QUERIES,
    k: int = DEFAULT_K,
    store_root: str | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Best k documents per query, files and commits together, from the stored index of all fields.

    First brings the index of ``store_root`` (none: an empty one) up to date with the
    tables and writes it to ``out_root``; see ``search_store`` for a search alone.
    """
    t = Tables(spark, root)
    out_root = out_root or work_dir(spark, "search-index")
    commits = graph.commit_nodes(t.git_commits).withColumnRenamed("commit_id", "id")
    files = cut(winning_files(t.tracked_branches, t))
    index_grams(t, files, commits, stored_index.read_index(spark, store_root), out_root)
    return search_store(spark, out_root, queries, k)


def search_store(
    spark: SparkSession, store_root: str, queries: Sequence[str] = DEFAULT_INDEX_QUERIES, k: int = DEFAULT_K
) -> DataFrame:
    """Best k documents per query from the index that an indexing run left in a store."""
    index = stored_index.read_index(spark, store_root)
    asked = [(query, gram) for query, gram, _ in search.query_gram_rows(spark, queries)]
    hits = cut(stored_index.segment_postings(index, spark, sorted({gram for _, gram in asked})))
    return search.best_stored(hits, index.documents, spark.createDataFrame(asked, "query STRING, gram STRING"), k)


def stored_hits(spark: SparkSession, index: stored_index.Index, queries: Sequence[str], doc_type: str, field: str) -> DataFrame:
    """Stored postings of the queries' grams in one field; only the files of these grams are read."""
    asked = sorted({gram for _, gram, _ in search.query_gram_rows(spark, queries)})
    hits = stored_index.segment_postings(index, spark, asked)
    return hits.where((F.col("doc_type") == doc_type) & (F.col("field") == field))


def symbol_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each symbol of a repository is defined and used in its indexed files."""
    return lines.symbol_index(cut(file_store(Tables(spark, root)).select("repo_id", "id", "path", "text")))


def search_by_regex(spark: SparkSession, root: str, patterns: Sequence[str] = DEFAULT_PATTERNS) -> DataFrame:
    """Every line of the indexed files that matches a regular expression, with its number."""
    t = Tables(spark, root)
    hits = lines.matching_lines(t.git_blobs, patterns)
    return winning_files(t.tracked_branches, t).join(hits, "object_id").select(
        "pattern", "repo_id", "id", "line_number", "path", "line"
    )


def ngram_match(
    spark: SparkSession,
    root: str,
    queries: Sequence[str] = DEFAULT_QUERIES,
    doc_type: str = "file",
    field: str = "text",
    mode: str = "any",
    index_root: str | None = None,
) -> DataFrame:
    """Documents holding any or all of a query's distinct grams in a field.

    With ``index_root`` (a store folder written by an indexing run) the stored index
    answers and no document is read; its state is that of the run.
    """
    if index_root is not None:
        hits = stored_hits(spark, stored_index.read_index(spark, index_root), queries, doc_type, field)
        return search.match(hits, search.query_frame(spark, queries), doc_type, field, mode)
    t = Tables(spark, root)
    if doc_type == "file":
        docs = file_store(t).select("repo_id", "id", field)
    else:
        docs = graph.distinct_commits(t.git_commits).select("repo_id", F.col("commit_id").alias("id"), "message")
    return search.match_scan(docs, field, queries, mode)


def find_string(
    spark: SparkSession,
    root: str,
    queries: Sequence[str] = DEFAULT_QUERIES,
    field: str = "text",
    index_root: str | None = None,
) -> DataFrame:
    """Winning file documents whose field contains a query, as a substring scan finds them.

    With ``index_root`` (a store folder written by an indexing run) the
    stored index narrows the candidates first; without it all texts are searched
    where they are read, and only the ids of those found go on.
    """
    t = Tables(spark, root)
    if index_root is None:
        files = winning_files(t.tracked_branches, t)
        if field == "text":
            hits = files.join(search.texts_with(t.git_blobs, queries), "object_id")
        else:
            hits = search.scan_contains(files, queries, field)
        return hits.select("query", "repo_id", "id", "path")
    store = file_store(t).select("repo_id", "id", "path", *([field] if field != "path" else []))
    stored = stored_hits(spark, stored_index.read_index(spark, index_root), queries, "file", field)
    hits = search.find_string(store, stored, queries, field=field)
    return hits.select("query", "repo_id", "id", "path")


def ranked_search(
    spark: SparkSession,
    root: str,
    queries: Sequence[str] = DEFAULT_QUERIES,
    field: str = "text",
    k: int = DEFAULT_K,
    index_root: str | None = None,
) -> DataFrame:
    """Best k winning file documents per query by BM25 over n-grams.

    With ``index_root`` (a store folder written by an indexing run) scores come from
    the stored index, and of the files only their paths are looked up.
    """
    t = Tables(spark, root)
    if index_root is not None:
        index = stored_index.read_index(spark, index_root)
        asked = [(query, gram) for query, gram, _ in search.query_gram_rows(spark, queries)]
        hits = cut(stored_hits(spark, index, queries, "file", field))
        best = search.best_stored(hits, index.documents, spark.createDataFrame(asked, "query STRING, gram STRING"), k)
        return best.join(winning_files(t.tracked_branches, t).select("repo_id", "id", "path"), ["repo_id", "id"]).select(
            "query", "rank", "repo_id", "id", "path", "score"
        )
    store = file_store(t).select("repo_id", "id", "path", *([field] if field != "path" else []))
    scores = search.bm25_scan(store, field, queries)
    best = search.top_k(scores, k)
    return best.join(store.select("repo_id", "id", "path"), ["repo_id", "id"]).select(
        "query", F.col("rank").cast("int").alias("rank"), "repo_id", "id", "path", "score"
    )


def rank_commit_messages(
    spark: SparkSession, root: str, queries: Sequence[str] = DEFAULT_MESSAGE_QUERIES, k: int = DEFAULT_K
) -> DataFrame:
    """Best k commits per query by BM25 over the n-grams of their messages."""
    t = Tables(spark, root)
    commits = graph.distinct_commits(t.git_commits).select("repo_id", F.col("commit_id").alias("id"), "message")
    scores = search.bm25_scan(commits, "message", queries)
    return search.top_k(scores, k).select(
        "query", F.col("rank").cast("int").alias("rank"), "repo_id", F.col("id").alias("commit_id"), "score"
    )


def term_search(
    spark: SparkSession, root: str, field: str = DEFAULT_TERM_FIELD, values: Sequence[str] = DEFAULT_TERMS
) -> DataFrame:
    """Commit documents whose exact field equals a value."""
    return search.term_search(Tables(spark, root).git_commits, field, values)


def date_range_search(spark: SparkSession, root: str, lo: datetime = DEFAULT_LO, hi: datetime = DEFAULT_HI) -> DataFrame:
    """Commits whose instant lies in [lo, hi]."""
    return search.date_range(Tables(spark, root).git_commits, lo, hi)


def person_commits_in_range(
    spark: SparkSession,
    root: str,
    emails: Sequence[str] = DEFAULT_TERMS,
    lo: datetime = DEFAULT_LO,
    hi: datetime = DEFAULT_HI,
) -> DataFrame:
    """Commits authored by given emails within [lo, hi]."""
    return search.person_commits_in_range(Tables(spark, root).git_commits, emails, lo, hi)


def find_string_in_messages(spark: SparkSession, root: str, queries: Sequence[str] = DEFAULT_MESSAGE_QUERIES) -> DataFrame:
    """Commits whose message contains a query."""
    return hist.find_string_in_messages(Tables(spark, root).git_commits, queries)


def tip_and_parent_ids(tracked_branches: DataFrame, remote_refs: DataFrame, git_commits: DataFrame) -> DataFrame:
    """(query_id): every tracked remote tip and the first parent of each."""
    heads = graph.branch_heads(tracked_branches, remote_refs)
    tips = heads.select(F.col("tip_id").alias("query_id"))
    firsts = (
        graph.distinct_commits(git_commits)
        .join(heads.select("repo_id", F.col("tip_id").alias("commit_id")), ["repo_id", "commit_id"], "left_semi")
        .where(F.size("parent_ids") > 0)
        .select(F.col("parent_ids")[0].alias("query_id"))
    )
    return tips.unionByName(firsts).distinct()


def find_by_commit(spark: SparkSession, root: str, ids: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Commit documents, child commits and stamped file documents of given commit ids.

    Without ``ids``, every tracked remote tip and its first parent are asked.
    """
    t = Tables(spark, root)
    if ids is None:
        ids = tip_and_parent_ids(t.tracked_branches, t.remote_refs, t.git_commits)
    elif not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(i,) for i in ids], "query_id STRING")
    return search.find_by_commit(t.git_commits, winning_files(t.tracked_branches, t).withColumnRenamed("tip_id", "changed_commit_id"), ids)


def search_files_by_change(
    spark: SparkSession,
    root: str,
    terms: DataFrame | None = None,
    lo: datetime = DEFAULT_CHANGED_FROM,
    hi: datetime = DEFAULT_CHANGED_TO,
) -> DataFrame:
    """File documents of a repository, or last changed by a commit, whose last change lies in [lo, hi].

    ``terms`` holds (field, value) with field repo_id or changed_commit_id; without
    it every cloned repository and every tracked remote tip is asked for.
    """
    t = Tables(spark, root)
    if terms is None:
        cloned = t.repositories.where("sync_state = 'Cloned'").select(F.lit("repo_id").alias("field"), F.col("id").alias("value"))
        tips = graph.branch_heads(t.tracked_branches, t.remote_refs)
        terms = cloned.unionByName(tips.select(F.lit("changed_commit_id").alias("field"), F.col("tip_id").alias("value")))
    terms = terms.distinct()
    changed = search.in_range(t.git_commits, lo, hi).select("repo_id", F.col("commit_id").alias("changed_commit_id"))
    docs = cut(file_documents_with_change_dates(spark, root).join(changed, ["repo_id", "changed_commit_id"], "left_semi"))
    found = [
        docs.withColumn("value", F.col(field)).join(terms.where(F.col("field") == field), "value")
        for field in ("repo_id", "changed_commit_id")
    ]
    return found[0].unionByName(found[1]).select(
        "field", "value", "repo_id", "id", "path", "changed_commit_id", "changed_date"
    )


def scoped_search(
    spark: SparkSession, root: str, queries: Sequence[str] = DEFAULT_QUERIES, scope: DataFrame | None = None
) -> DataFrame:
    """Literal hits in per-branch file text, limited to a scope of (repo_id, branch).

    Without ``scope``, every repository's branch with priority 0 is in scope.
    """
    t = Tables(spark, root)
    if scope is None:
        scope = t.tracked_branches.where(F.col("priority") == 0).select("repo_id", F.col("name").alias("branch"))
    scope = scope.select("repo_id", "branch").distinct()
    branches = t.tracked_branches.join(scope.withColumnRenamed("branch", "name"), ["repo_id", "name"], "left_semi")
    # Each text is searched once, however many branches and paths share it.
    files = trees.tip_blobs(branches, t.remote_refs, t.git_commits, t.git_trees)
    return files.join(search.texts_with(t.git_blobs, queries), "object_id").select(
        "query", "repo_id", F.col("name").alias("branch"), "path"
    )
