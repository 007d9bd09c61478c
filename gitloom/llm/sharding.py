"""Move documents between shards so that all shards get equal bytes and as little as possible moves.

Equal texts share a shard: they gather where most of their bytes lie already. All
texts then form blocks by their hash. A minimum-cost flow over the old shards'
sizes and the new capacities says how many bytes go from which shard to which;
blocks are chosen to make up these amounts, large ones first. Only sizes of blocks
reach the driver: a fixed number per shard, however many documents there are.
Shards that nothing enters or leaves are not written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gitloom.checkpoints import work_dir
from gitloom.llm.shared import saved, table

#: Blocks per old shard.
BLOCKS = 4096
#: Copies of one text beyond this part of a shard are parted, or shards could not be equal.
LARGE = 1 / 2
#: Parts of such copies per shard's worth of bytes.
PARTS = 64
#: Documents that are numbered by one task.
RUN = 20_000


def least_cost_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts ``flow[i][j]`` from ``supply`` i to ``capacity`` j at the least total cost.

    Adds the cheapest path until all supply is placed; a path may take back
    earlier amounts. The capacities must hold the supply.
    """
    left, room = list(supply), list(capacity)
    flow = [[0] * len(room) for _ in left]
    while any(left):
        # Cheapest way to reach each target from any source that has something left.
        price = [0 if amount else float("inf") for amount in left]
        reach, came, back = [float("inf")] * len(room), [0] * len(room), [-1] * len(left)
        changed = True
        while changed:
            changed = False
            for i in range(len(left)):
                for j in range(len(room)):
                    if price[i] + cost[i][j] < reach[j]:
                        reach[j], came[j], changed = price[i] + cost[i][j], i, True
                    if flow[i][j] and reach[j] - cost[i][j] < price[i]:
                        price[i], back[i], changed = reach[j] - cost[i][j], j, True
        end = min((j for j in range(len(room)) if room[j]), key=reach.__getitem__)
        path, j = [], end
        while True:
            path.append((came[j], j))
            if back[came[j]] < 0:
                break
            j = back[came[j]]
        start = path[-1][0]
        returned = [flow[path[k][0]][path[k + 1][1]] for k in range(len(path) - 1)]
        amount = min([left[start], room[end], *returned])
        for k, (i, j) in enumerate(path):
            flow[i][j] += amount
            if k + 1 < len(path):
                flow[i][path[k + 1][1]] -= amount
        left[start] -= amount
        room[end] -= amount
    return flow


def plan_moves(blocks: list[tuple[int, int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """The new shard of each block (home shard, block, part, bytes), for equal bytes and least moved."""
    olds = max([shards, *(home + 1 for home, *_ in blocks)])
    supply = [0] * olds
    for home, _, _, size in blocks:
        supply[home] += size
    total = sum(supply)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    flow = least_cost_flow(supply, room, [[int(i != j) for j in range(shards)] for i in range(olds)])
    moves = []
    for home, block, part, size in sorted(blocks, key=lambda b: (-b[3], b)):
        fitting = [j for j in range(shards) if room[j] >= size]
        if fitting:
            new = max(fitting, key=lambda j: (min(flow[home][j], size), j == home, room[j]))
        else:
            new = max(range(shards), key=room.__getitem__)
        flow[home][new] -= size
        room[new] -= size
        moves.append((home, block, part, new))
    return moves


def gathered_texts(sizes: DataFrame, share: int) -> DataFrame:
    """Texts that lie in several shards or outgrow one: hash, home, parts.

    ``home`` is the shard with most of a text's bytes. A text whose copies fill more
    than ``LARGE`` of a shard's ``share`` has no home and is dealt in ``parts``.
    """
    held = sizes.groupBy("hash", "old").agg(F.sum("size").alias("bytes"))
    texts = held.groupBy("hash").agg(
        F.max_by("old", F.struct("bytes", "old")).alias("home"),
        F.count("*").alias("places"),
        F.sum("bytes").alias("bytes"),
    )
    large = F.col("bytes") > LARGE * share
    return texts.where(large | (F.col("places") > 1)).select(
        "hash", F.when(~large, F.col("home")).alias("home"), F.when(large, F.ceil(PARTS * F.col("bytes") / share)).alias("parts")
    )


def reshard(docs: DataFrame, old: Column, shards: int = 8) -> DataFrame:
    """Deal ``docs`` (with doc_id and text) to ``shards`` shards of nearly equal bytes.

    ``old`` is the number of the shard in which a row lies now, from 0. A row's
    size is its text's UTF-8 bytes plus one; a null text has none. Returns
    ``row`` (all columns as they came), ``old``, ``shard`` and ``slot``, the row's
    place in its shard, without gaps from 0. Equal texts, repeated rows among
    them, get one shard unless they fill more than half of one; null counts as an
    empty text.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(docs["doc_id"], F.lit(-1)).alias("id"),
        old.cast("int").alias("old"),
        F.xxhash64(text).alias("hash"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
    )
    sizes = saved(rows.select("id", "old", "hash", "size"), "sizes")
    count, total = sizes.agg(F.count("*"), F.sum("size")).first()
    texts = saved(gathered_texts(sizes, max(1, (total or 0) // shards)), "gathered-texts")

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.join(texts, "hash", "left").select(
            *rows.columns,
            F.coalesce("home", "old").alias("home"),
            F.when(F.col("parts").isNull(), F.pmod("hash", F.lit(BLOCKS))).otherwise(F.col("hash")).alias("block"),
            F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"),
        )

    key = ["home", "block", "part"]
    sizes = in_blocks(sizes)
    blocks = sizes.groupBy(*key).agg(F.sum("size").alias("bytes")).collect()
    moves = docs.sparkSession.createDataFrame(
        plan_moves([tuple(r) for r in blocks], shards), "home int, block long, part int, shard int"
    )
    runs = F.pmod(F.xxhash64("id", "size"), F.lit(-(-count // (RUN * shards)) or 1)).alias("run")
    placed = sizes.join(F.broadcast(moves), key).groupBy("shard", runs).agg(F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("shard").orderBy("run")) - F.col("n")
    starts = saved(placed.select("shard", "run", before.alias("start")), "starts")
    dealt = in_blocks(rows).join(F.broadcast(moves), key).select("row", "id", "old", "hash", "shard", runs)
    place = F.row_number().over(W.partitionBy("shard", "run").orderBy("id", "hash")) - 1
    return dealt.withColumn("place", place).join(starts, ["shard", "run"]).select(
        "row", "old", "shard", (F.col("start") + F.col("place")).alias("slot")
    )


def write_shards(dealt: DataFrame, path: str) -> list[int]:
    """Write the shards that rows of ``dealt`` enter or leave, each to a folder of its own under ``path``.

    Returns their numbers; the files of all other shards can stay as they are.
    """
    changed = dealt.where("old <> shard").select(F.explode(F.array("old", "shard")).alias("shard")).distinct()
    numbers = sorted(r["shard"] for r in changed.collect())
    dealt.where(F.col("shard").isin(numbers)).write.partitionBy("shard").parquet(path)
    return numbers


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the documents, so far stored by source, as eight shards of equal bytes, and list what is where."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    by_source = F.crc32(F.coalesce("source", F.lit("")).cast("binary")) % 8
    dealt = reshard(docs, by_source).select("row.doc_id", "row.text", "old", "slot", "shard")
    path = work_dir(spark, "shards")
    written = write_shards(dealt, path)
    now = spark.read.schema(dealt.schema).parquet(path).unionByName(dealt.where(~F.col("shard").isin(written)))
    text = F.coalesce("text", F.lit(""))
    return now.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
