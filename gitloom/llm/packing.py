"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut only when they are longer than a sequence. Pieces that fill a
sequence need no partner. The rest is dealt into blocks of a few thousand
pieces, and each block is packed by a grouping genetic algorithm: a packing is
a set of bins, and a child takes whole well-filled bins of one parent, keeps
the other parent's bins that do not clash with them, and best-fits the
documents this displaces. Several islands evolve each block in tasks of their
own; between two epochs each island's best packing moves to its neighbour.
"""

from __future__ import annotations

import base64
import os
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.llm.shared import saved, table

SEQUENCE = 1024
#: Pieces to a block: large enough that the last, part-filled bin of a block hardly counts.
BLOCK = 4096
ISLANDS = 3
POPULATION = 4
CHILDREN = 8
#: Share of a bin that must be used for it to be passed on whole.
WELL_FILLED = 0.98

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}

#: The fast encoder fails on white space about ten times as long as this.
LONG_BLANK = re.compile(r"\s{100000}")

_ENCODERS: dict[str, object] = {}


def encoder(folder: str):
    """The byte-level BPE of 50,257 ids, read from its rank file once per process."""
    if folder not in _ENCODERS:
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _ENCODERS[folder] = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL
        )
    return _ENCODERS[folder]


def encode(text: str, folder: str) -> np.ndarray:
    """The token ids of a text; one with very long white space goes through the slower library."""
    if len(text) >= 100_000 and LONG_BLANK.search(text):
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids)
    return encoder(folder).encode_to_numpy(text, allowed_special="all")


def token_pieces(docs: DataFrame, tokenizers: str, end_id: int = 2, longest: int = SEQUENCE) -> DataFrame:
    """Tokenise ``docs`` (doc_id long, text string) and cut what is longer than ``longest``.

    Every document ends with ``end_id``; a null text is that id alone. Only the
    first piece of a cut document may be shorter than ``longest``. Returns
    doc_id, piece, start, length and ``ids``, little-endian 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = np.append(encode(text.as_py() or "", tokenizers), end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % longest or longest, len(ids) + 1, longest)]
                    if len(ids) <= longest:
                        cuts = [0, len(ids)]
                    rows += [
                        (doc, k, a, b - a, ids[a:b].tobytes())
                        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                    ]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.toDF("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary"
    )


class Bins:
    """Bins of one packing, found by their free space in constant time."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.items: list[list[int]] = []
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.mask = 0  # bit f is set if some bin has f free

    def add_bin(self, items: list[int], free: int) -> None:
        self.by_free[free].append(len(self.items))
        self.mask |= 1 << free
        self.items.append(items)

    def best_fit(self, items: list[int]) -> None:
        """Put each item, longest first, into the fullest bin that still takes it."""
        lengths = self.lengths
        for item in items:
            need = lengths[item]
            fits = self.mask >> need
            if not fits:
                self.add_bin([item], self.capacity - need)
                continue
            free = need + (fits & -fits).bit_length() - 1
            where = self.by_free[free]
            found = where.pop()
            if not where:
                self.mask ^= 1 << free
            self.items[found].append(item)
            self.by_free[free - need].append(found)
            self.mask |= 1 << (free - need)


def _fitness(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewest bins first; of those, the most uneven filling, which leaves room that can be used."""
    return -len(bins), sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def crossover(
    giver: list[list[int]], taker: list[list[int]], lengths: list[int], capacity: int, rng: random.Random
) -> list[list[int]]:
    """``taker`` with about half of the giver's well-filled bins put in whole."""
    full = [b for b in giver if sum(lengths[i] for i in b) >= WELL_FILLED * capacity and rng.random() < 0.5]
    placed = {i for b in full for i in b}
    child, displaced = Bins(lengths, capacity), []
    for b in full:
        child.add_bin(b[:], capacity - sum(lengths[i] for i in b))
    for b in taker:
        if placed.isdisjoint(b):
            child.add_bin(b[:], capacity - sum(lengths[i] for i in b))
        else:
            displaced += [i for i in b if i not in placed]
    displaced.sort(key=lengths.__getitem__, reverse=True)
    child.best_fit(displaced)
    return child.items


def evolve(
    lengths: list[int], capacity: int, seed: int, elites: list[list[list[int]]] = (), children: int = CHILDREN
) -> list[list[int]]:
    """The best packing found from ``elites`` and fresh best-fit packings.

    Ends as soon as a packing uses no more bins than the total length needs.
    """
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    pool = [(_fitness(e, lengths), e) for e in elites]
    while len(pool) < POPULATION and not any(len(p) <= least for _, p in pool):
        jitter = 0 if not pool else capacity // 16
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] - (rng.random() * jitter if jitter else 0))
        fresh = Bins(lengths, capacity)
        fresh.best_fit(order)
        pool.append((_fitness(fresh.items, lengths), fresh.items))
    for _ in range(children):
        pool.sort(key=lambda p: p[0], reverse=True)
        if len(pool[0][1]) <= least:
            break
        giver, taker = rng.sample(pool[:POPULATION], 2)
        child = crossover(giver[1], taker[1], lengths, capacity, rng)
        pool[POPULATION - 1 :] = [(_fitness(child, lengths), child)]
    return max(pool, key=lambda p: p[0])[1]


def _epoch(capacity: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """One island's epoch. Rows hold each item once for every packing that arrives."""
        block, island = map(int, key)
        rows = rows.sort_values(["came_from", "item"], kind="stable")
        first = rows[rows["came_from"] == rows["came_from"].iloc[0]]
        elites = []
        for _, one in rows[rows["bin"] >= 0].groupby("came_from"):
            bins: dict[int, list[int]] = {}
            for i, b in enumerate(one["bin"].tolist()):
                bins.setdefault(b, []).append(i)
            elites.append(list(bins.values()))
        lengths = first["length"].tolist()
        best = evolve(lengths, capacity, seed=block * 1_000_003 + island, elites=elites)
        at = np.zeros(len(first), np.int64)
        offset = np.zeros(len(first), np.int64)
        for b, items in enumerate(best):
            place = 0
            for i in items:
                at[i], offset[i] = b, place
                place += lengths[i]
        return pd.DataFrame(
            {"block": block, "island": island, "item": first["item"].to_numpy(), "length": lengths,
             "bin": at, "offset": offset, "bins": len(best)}
        )

    return run


#: A training sequence: its ids in one string of bytes, and which piece of which document lies where.
SEQUENCES = (
    "sequence_id long, ids binary, "
    "pieces array<struct<doc_id:long,piece:int,start:long,length:long,offset:long>>"
)


def _joined(pieces: pa.Table, places: pa.Table) -> pa.Table:
    """The sequences of one block: each bin's pieces in the order of their offsets."""
    at = {item: (b, o) for item, b, o in zip(*(places[c].to_pylist() for c in ("item", "bin", "offset")), strict=True)}
    bins: dict[int, list[tuple[int, int]]] = {}
    for row, item in enumerate(pieces["_item"].to_pylist()):
        b, offset = at[item]
        bins.setdefault(b, []).append((offset, row))
    block = pieces["block"][0].as_py() if len(pieces) else 0
    ids = pieces["ids"].to_pylist()
    plain = pieces.select(["doc_id", "piece", "start", "length"]).to_pylist()
    kinds = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
    inside = pa.list_(pa.struct([*kinds, ("offset", pa.int64())]))
    rows = [sorted(found) for found in bins.values()]
    return pa.table(
        {
            "sequence_id": pa.array([(block << 32) + b for b in bins], pa.int64()),
            "ids": pa.array([b"".join(ids[i] for _, i in found) for found in rows], pa.binary()),
            "pieces": pa.array([[plain[i] | {"offset": o} for o, i in found] for found in rows], inside),
        }
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Join ``pieces``, which have a ``length`` of 1 to ``capacity``, into training sequences.

    Returns one row per sequence, see ``SEQUENCES``; its pieces follow each other
    without a gap. Equal lengths may trade places between runs over differently
    stored input, never the number of sequences a block needs. An empty input
    gives an empty result.
    """
    pieces = saved(pieces.withColumn("_item", F.monotonically_increasing_id()), "pieces", "zstd")
    short = F.col("length") < capacity
    blocks = -(-pieces.where(short).count() // BLOCK) or 1
    block = F.pmod(F.xxhash64("_item"), F.lit(blocks)).alias("block")
    shape = "block long, island int, item long, length long, bin long, offset long, bins int"
    start = pieces.where(short).select(
        block,
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("_item").alias("item"),
        "length",
        F.lit(0).alias("came_from"),
        F.lit(-1).cast("long").alias("bin"),
    )
    first = saved(start.groupBy("block", "island").applyInPandas(_epoch(capacity), shape), "epoch")
    moved = first.select(
        "block",
        F.explode(F.array("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)))).alias("to"),
        "item",
        "length",
        F.col("island").alias("came_from"),
        "bin",
    ).withColumnRenamed("to", "island")
    last = saved(moved.groupBy("block", "island").applyInPandas(_epoch(capacity), shape), "epoch")
    best = last.groupBy("block").agg(F.min(F.struct("bins", "island"))["island"].alias("island"))
    places = last.join(best, ["block", "island"]).select("block", "item", "bin", "offset")
    # A block's ids are sent once, to the task that writes all its sequences.
    joined = (
        pieces.where(short)
        .select("*", block)
        .groupBy("block")
        .cogroup(places.groupBy("block"))
        .applyInArrow(_joined, SEQUENCES)
    )
    whole = F.struct("doc_id", "piece", "start", "length", F.lit(0).cast("long").alias("offset"))
    full = pieces.where(~short).select((-F.col("_item") - 1).alias("sequence_id"), "ids", F.array(whole).alias("pieces"))
    return joined.unionByName(full)


def training_sequences(docs: DataFrame, tokenizers: str) -> DataFrame:
    """The tokens of ``docs`` (doc_id, text) as training sequences, see ``SEQUENCES``."""
    return pack(token_pieces(docs.select("doc_id", "text"), tokenizers))


def packed_documents(docs: DataFrame, tokenizers: str) -> DataFrame:
    """Where each piece of each document lies in the written sequences, with a checksum of its ids there."""
    sequences = saved(training_sequences(docs, tokenizers), "sequences", "zstd")
    found = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    own = F.substring("ids", (4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    return found.select(
        "p.doc_id", "p.piece", "p.start", "p.length", F.crc32(own).alias("ids_crc32"), "sequence_id", "p.offset"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, packed into as few sequences of 1024 tokens as can be found."""
    return packed_documents(table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
