"""Git mirrors on a shared file system, read into the ``git_*`` tables.

Each repository is read by ``git`` itself, inside Spark tasks:

* ``read_refs`` lists branch tips (and ``HEAD``) with ``git for-each-ref``,
  one small task per repository.
* ``list_objects`` lists object ids and types with ``git cat-file
  --batch-all-objects --batch-check``; only ids travel.
* ``read_commits``, ``read_trees`` and ``read_blobs`` spread those ids over
  many tasks (hash-partitioned by object id, so one large repository is read
  by many tasks at once), and each task runs one ``git cat-file --batch`` over
  its share and parses the objects.

The mirrors must sit on a path every executor can read, and executors need
``git``.  Names, emails and messages that are not UTF-8 become null; tree
entry names stay raw bytes.
"""

from __future__ import annotations

import subprocess
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gitloom.sources.tables import SCHEMAS

# Git writes folder modes without the leading zero.
TREE_MODE = "040000"
KIND_BY_MODE = {"40000": "tree", "040000": "tree", "160000": "commit"}


def _git(path: str, *args: str, data: bytes | None = None) -> bytes:
    return subprocess.run(["git", "-C", path, *args], input=data, capture_output=True, check=True).stdout


def _text(raw: bytes) -> str | None:
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


def read_refs(mirrors: DataFrame) -> DataFrame:
    """(repo_id, branch, commit_id) of every local branch, plus HEAD when it names a commit."""

    def refs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for repo, path in zip(batch["repo_id"], batch["path"]):
                out = _git(path, "for-each-ref", "--format=%(objectname) %(refname)", "refs/heads")
                for line in out.decode("utf-8", "surrogateescape").splitlines():
                    oid, ref = line.split(" ", 1)
                    rows.append((repo, ref[len("refs/heads/"):], oid))
                head = subprocess.run(["git", "-C", path, "rev-parse", "--verify", "-q", "HEAD"], capture_output=True)
                if head.returncode == 0:
                    rows.append((repo, "HEAD", head.stdout.decode().strip()))
            yield pd.DataFrame(rows, columns=["repo_id", "branch", "commit_id"])

    return mirrors.select("repo_id", "path").mapInPandas(refs, SCHEMAS["git_refs"])


def list_objects(mirrors: DataFrame) -> DataFrame:
    """(repo_id, path, object_id, type) of every object in each mirror."""

    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for repo, path in zip(batch["repo_id"], batch["path"]):
                out = _git(path, "cat-file", "--batch-all-objects", "--batch-check=%(objectname) %(objecttype)")
                pairs = [line.split(" ") for line in out.decode().splitlines()]
                yield pd.DataFrame(
                    {
                        "repo_id": repo,
                        "path": path,
                        "object_id": [p[0] for p in pairs],
                        "type": [p[1] for p in pairs],
                    },
                    columns=["repo_id", "path", "object_id", "type"],
                )

    return mirrors.select("repo_id", "path").mapInPandas(
        listing, "repo_id STRING, path STRING, object_id STRING, type STRING"
    )


def _cat(path: str, ids: list[str]) -> Iterator[tuple[str, str, bytes]]:
    """(object_id, type, body) for each id, from one ``git cat-file --batch`` run."""
    out = _git(path, "cat-file", "--batch", data=("\n".join(ids) + "\n").encode())
    pos = 0
    while pos < len(out):
        eol = out.index(b"\n", pos)
        header = out[pos:eol].decode().split(" ")
        if len(header) < 3:  # "<id> missing"
            pos = eol + 1
            continue
        size = int(header[2])
        body = out[eol + 1 : eol + 1 + size]
        pos = eol + 1 + size + 1
        yield header[0], header[1], body


def _person(line: bytes) -> tuple[str | None, str | None, int, int]:
    """Name, email, epoch seconds and offset minutes of an author or committer line."""
    lt, gt = line.index(b"<"), line.rindex(b">")
    name = _text(line[:lt].rstrip(b" "))
    email = _text(line[lt + 1 : gt])
    when, zone = line[gt + 1 :].split()
    sign = -1 if zone.startswith(b"-") else 1
    minutes = sign * (int(zone[1:3]) * 60 + int(zone[3:5]))
    return name, email, int(when), minutes


def parse_commit(repo: str, oid: str, body: bytes) -> tuple:
    head, _, message = body.partition(b"\n\n")
    tree, parents, author, committer = None, [], None, None
    for line in head.split(b"\n"):
        if line.startswith(b"tree "):
            tree = line[5:].decode()
        elif line.startswith(b"parent "):
            parents.append(line[7:].decode())
        elif line.startswith(b"author "):
            author = _person(line[7:])
        elif line.startswith(b"committer "):
            committer = _person(line[10:])
    return (
        repo,
        oid,
        tree,
        parents,
        author[0],
        author[1],
        committer[0],
        committer[1],
        committer[2],
        committer[3],
        _text(message),
    )


def parse_tree(repo: str, oid: str, body: bytes) -> list[tuple]:
    rows, pos = [], 0
    while pos < len(body):
        space = body.index(b" ", pos)
        nul = body.index(b"\0", space)
        mode = body[pos:space].decode()
        name = body[space + 1 : nul]
        target = body[nul + 1 : nul + 21].hex()
        kind = KIND_BY_MODE.get(mode, "blob")
        rows.append((repo, oid, name, kind, target, TREE_MODE if kind == "tree" else mode))
        pos = nul + 21
    return rows


def _read(objects: DataFrame, wanted_type: str, schema: str, to_rows) -> DataFrame:
    n_parts = int(objects.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for (repo, path), group in batch.groupby(["repo_id", "path"]):
                for oid, kind, body in _cat(path, list(group["object_id"])):
                    if kind == wanted_type:
                        rows.extend(to_rows(repo, oid, body))
            yield pd.DataFrame(rows, columns=[c.split(" ")[0] for c in schema.split(", ")])

    return (
        objects.where(F.col("type") == wanted_type)
        .repartition(n_parts, "object_id")
        .mapInPandas(read, schema)
    )


def read_commits(mirrors: DataFrame) -> DataFrame:
    """Every commit object of each mirror, as ``git_commits`` rows."""
    return _read(list_objects(mirrors), "commit", SCHEMAS["git_commits"], lambda r, o, b: [parse_commit(r, o, b)])


def read_trees(mirrors: DataFrame) -> DataFrame:
    """Every tree object's direct entries, as ``git_trees`` rows."""
    return _read(list_objects(mirrors), "tree", SCHEMAS["git_trees"], parse_tree)


def read_blobs(mirrors: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Blob bytes, as ``git_blobs`` rows; only the ``wanted`` ids (column blob_id) when given."""
    objects = list_objects(mirrors)
    if wanted is not None:
        objects = objects.join(wanted.select(F.col("blob_id").alias("object_id")).distinct(), "object_id", "left_semi")
    return _read(objects, "blob", SCHEMAS["git_blobs"], lambda r, o, b: [(o, b)])
