"""Fill-in-the-middle training texts, put together by a secondary sort.

A text is cut into prefix, middle and suffix, and the middle moves to the end behind
marks, so that a model learns to fill gaps. Nothing holds a whole output text:

1. Each document is cut into units (runs of ASCII letters, or single other
   characters) and gives pieces of some thousand units, numbered by their place in
   the output.
2. Pieces are dealt by document and sorted by place, so each task reads one output
   after the other from start to end: to write it, or to digest it.
3. The way back reads the marks in that stream, gives each piece its place in the
   original and sorts again, within the tasks that hold the pieces already.

Which texts change, and where they are cut, depends only on the document's id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.llm.shared import table

#: The marks before prefix, middle and suffix, in the order of the original text.
MARKS = (b"<P>", b"<M>", b"<S>")
#: Output order of the parts: prefix, suffix, middle; or suffix first.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Of a hundred texts so many are cut, and of a hundred cut ones so many start with the suffix.
CUT, SUFFIX_FIRST = 90, 20
#: Units in a piece.
UNITS = 8192

_LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))

ABOUT = "key long, id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"{ABOUT}, place int, last boolean, text binary"
RESTORED = f"{ABOUT}, part int, place int, output_sha256 string, text binary"
DIGESTS = "id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def unit_starts(text: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text starts."""
    b = np.frombuffer(text, np.uint8)
    letter, start = _LETTERS[b], (b & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(start)


def characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def plan(doc_id: int | None, text: bytes, n: int, seed: int) -> tuple[str, int, int]:
    """The form of a text of ``n`` units, and after how many of them prefix and middle end."""
    name = "" if doc_id is None else doc_id
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    a, b, cut, first = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    if not text or cut % 100 >= CUT or any(mark in text for mark in MARKS):
        return "plain", n, n
    a, b = sorted((a % (n + 1), b % (n + 1)))
    return ("spm" if first % 100 < SUFFIX_FIRST else "psm"), a, b


def pieces_of(doc_id: int | None, text: bytes, seed: int) -> tuple[tuple, list[bytes]]:
    """(n, form, prefix_chars, middle_chars) of a text, and the pieces of its output in order."""
    starts = np.append(unit_starts(text), len(text))
    n = len(starts) - 1
    form, a, b = plan(doc_id, text, n, seed)

    def chunks(first: int, end: int) -> list[bytes]:
        edges = [*starts[first:end:UNITS], starts[end]]
        return [text[x:y] for x, y in zip(edges, edges[1:])] or [b""]

    if form == "plain":
        return (n, form, None, None), chunks(0, n)
    parts = [chunks(0, a), chunks(a, b), chunks(b, n)]
    for mark, part in zip(MARKS, parts, strict=True):
        part[0] = mark + part[0]
    about = (n, form, characters(text[: starts[a]]), characters(text[starts[a] : starts[b]]))
    return about, [piece for k in ORDERS[form] for piece in parts[k]]


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [f.split() for f in ddl.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields]
    )


def output_pieces(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The output of every document in pieces, each document's in one partition and in order.

    ``docs`` are (id long, text string). ``key`` tells rows apart that repeat an id or
    have none; a missing text counts as empty and gives one empty piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for key, doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True):
                    about, pieces = pieces_of(doc_id, text or b"", seed)
                    rows += [(key, doc_id, *about, k, k == len(pieces) - 1, piece) for k, piece in enumerate(pieces)]
                yield _batch(rows, PIECES)

    keyed = docs.toDF("id", "text").select(F.monotonically_increasing_id().alias("key"), "id", F.col("text").cast("binary"))
    return keyed.mapInArrow(run, PIECES).repartition("key").sortWithinPartitions("key", "place")


def training_texts(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, text) with the whole output text of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            rows = []
            for _, doc_id, *about, _, last, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append(text)
                if last:
                    rows.append((doc_id, *about, b"".join(held).decode()))
                    held = []
            yield _batch(rows, out)

    out = "id long, n long, form string, prefix_chars long, middle_chars long, text string"
    return output_pieces(docs, seed).mapInArrow(run, out)


def restored_pieces(outputs: DataFrame) -> DataFrame:
    """The pieces of ``output_pieces`` without marks and in the order of the original texts.

    Each document ends with an empty piece that carries the digest of its output.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, part = hashlib.sha256(), 0
        for batch in batches:
            rows = []
            for *about, place, last, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digest.update(text)
                # No original that was cut holds a mark, so a piece that starts with one starts a part.
                if about[3] != "plain" and text[:3] in MARKS:
                    part, text = MARKS.index(text[:3]), text[3:]
                rows.append((*about, part, place, None, text))
                if last:
                    rows.append((*about, len(MARKS), place, digest.hexdigest(), b""))
                    digest, part = hashlib.sha256(), 0
            yield _batch(rows, RESTORED)

    return outputs.mapInArrow(run, RESTORED).sortWithinPartitions("key", "part", "place")


def digests(restored: DataFrame) -> DataFrame:
    """One row per document with the digests of its output and of the text rebuilt from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256()
        for batch in batches:
            rows = []
            for _, *about, _, _, output, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digest.update(text)
                if output is not None:
                    rows.append((*about, output, digest.hexdigest()))
                    digest = hashlib.sha256()
            yield _batch(rows, DIGESTS)

    return restored.mapInArrow(run, DIGESTS)


def document_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's training text and of the original rebuilt from it."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return digests(restored_pieces(output_pieces(docs))).withColumnRenamed("id", "doc_id")
