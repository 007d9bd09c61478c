"""Working trees on disk: read checked-out files as strict UTF-8 text.

``read_worktree`` reads a whole folder; ``index_worktree`` reads each pending
file by its own path.  Both work inside tasks with plain file names, so any
name works, and a file that cannot be read doesn't stop the rest.

Layout of a working-tree folder: ``<root>/<repo_id>/<branch>/<path>``, with
the branch name URL-encoded (``/`` becomes ``%2F``) so that it is one folder.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.checkpoints import cut
from gitloom.functions import file_id
from gitloom.operators import catalog

READ_SCHEMA = "repo_id STRING, branch STRING, path STRING, changed_commit_id STRING, content BINARY, error STRING"
# Rows are handed on together until they hold so many bytes or are so many.
BATCH_BYTES = 4 << 20
BATCH_ROWS = 1000


def _in_batches(rows: Iterable[tuple], columns: list[str], size: str | None = None) -> Iterator[pd.DataFrame]:
    """Rows as data frames, each with about ``BATCH_BYTES`` in column ``size`` at most.

    A frame for every file would take longer than reading it, and one for all
    files of a task would hold them all in memory.
    """
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[columns.index(size)] or b"") if size else 0
        if total >= BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield pd.DataFrame(held, columns=columns)
            held, total = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _dealt(df: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt over as many tasks as a shuffle has.

    Names are small but what they stand for is not: left to itself, Spark would
    give a few tasks all the names.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def _entries(folders: Iterable[str]) -> Iterator[tuple[str, bool]]:
    """The entries of each folder; names that are not UTF-8 and folders that cannot be read are left out."""
    for folder in folders:
        try:
            with os.scandir(folder) as entries:
                found = [(e.path, e.is_dir(follow_symlinks=False)) for e in entries if _is_text(e.path)]
        except OSError:
            continue
        yield from found


def _folders_and_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield from _in_batches(_entries(batch["path"]), ["path", "is_folder"])


def _is_text(name: str) -> bool:
    try:
        name.encode("utf-8")
    except UnicodeEncodeError:
        return False
    return True


def _files(paths: Iterable[str]) -> Iterator[tuple[str, bytes]]:
    """Each file that can be read."""
    for path in paths:
        try:
            with open(path, "rb") as fh:
                content = fh.read()
        except OSError:
            continue
        yield path, content


def _contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield from _in_batches(_files(batch["path"]), ["path", "content"], "content")


def read_worktree(spark: SparkSession, root: str) -> DataFrame:
    """(path, text, size) of every file under ``root`` that is valid UTF-8.

    ``root`` is a folder that every executor has mounted, and ``path`` is relative
    to it, exactly as on disk.  Folders are listed level by level inside
    tasks.  Files that cannot be read or are not valid UTF-8 are skipped, and
    so are links and names that are not UTF-8; the rest go on.
    """
    base = os.path.abspath(re.sub("^file:(//)?", "", root))
    folders, files = spark.createDataFrame([(base,)], "path STRING"), None
    while not folders.isEmpty():
        listed = cut(_dealt(folders, "path").mapInPandas(_folders_and_files, "path STRING, is_folder BOOLEAN"))
        found = listed.where("not is_folder").select("path")
        files = found if files is None else files.unionByName(found)
        folders = listed.where("is_folder").select("path")
    text = F.col("content").cast("string")
    return (
        _dealt(files, "path")
        .mapInPandas(_contents, "path STRING, content BINARY")
        .where(F.is_valid_utf8(text))
        .select(
            F.substring("path", len(base) + 2, 1 << 30).alias("path"),
            text.alias("text"),
            F.octet_length("content").cast("bigint").alias("size"),
        )
    )


def worktree_file(root: str, repo_id: str, branch: str, path: str) -> str:
    """Where a queued file lives under a working-tree folder."""
    return os.path.join(root, repo_id, quote(branch, safe=""), path)


def _read_files(root: str):
    def read_each(batch: pd.DataFrame) -> Iterator[tuple]:
        for row in batch.itertuples(index=False):
            content, error = None, None
            try:
                with open(worktree_file(root, row.repo_id, row.branch, row.path), "rb") as fh:
                    content = fh.read()
            except OSError as exc:
                error = type(exc).__name__
            yield (*row, content, error)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _in_batches(read_each(batch), [*batch.columns, "content", "error"], "content")

    return read


def read_pending(file_queue: DataFrame, root: str) -> DataFrame:
    """Pending queue rows with the bytes read from the working tree (or the read error)."""
    pending = catalog.pending_files(file_queue)
    return _dealt(pending, "repo_id", "path").mapInPandas(_read_files(root), READ_SCHEMA)


def index_worktree_files(file_queue: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """(documents, new file queue) for the pending files read from ``root``.

    A file is indexed when it could be read and is valid UTF-8; its document
    holds the text verbatim and the queued changed commit.  Files that could
    not be read, or are not UTF-8, stay pending.
    """
    read = read_pending(file_queue, root)
    text = F.col("content").cast("string")
    ok = read.where(F.col("content").isNotNull() & F.is_valid_utf8(text))
    docs = ok.select(
        "repo_id",
        "branch",
        "path",
        file_id("repo_id", "path").alias("id"),
        text.alias("text"),
        "changed_commit_id",
    )
    queue = catalog.mark_files_indexed(file_queue, ok.select("repo_id", "branch", "path", "changed_commit_id"))
    return docs, queue


def index_worktree(spark: SparkSession, root: str, worktree_root: str | None = None) -> DataFrame:
    """Documents of the pending queued files of ``root``'s file queue read from a working tree."""
    from gitloom.sources.tables import Tables

    if worktree_root is None:
        raise ValueError("index_worktree needs the folder of a checked-out working tree")
    docs, _ = index_worktree_files(Tables(spark, root).file_queue, worktree_root)
    return docs
