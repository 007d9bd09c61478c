"""What the corpus operators share: written intermediate tables and per-task word caches."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from gitloom.checkpoints import work_dir

#: Words that a task remembers before it starts afresh; bounds the memory of a Python worker.
REMEMBERED_WORDS = 400_000


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps read the files, so a lost executor costs a reread and never the
    work before, and the planner knows how large the table is. Without a
    ``compression`` the session's own is used.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


class WordMemory(dict):
    """A dict from word to value that works out all unknown words of a batch in one call.

    Text repeats its words, so what a model says about a word is computed once
    and then looked up. The memory is emptied when it is full, which changes
    nothing but the time taken.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], most: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.most = compute, most

    def learn(self, words: Iterable[str]) -> None:
        """Make sure that every one of ``words`` can be looked up."""
        met = set(words)
        new = [w for w in met if w not in self]
        if len(self) + len(new) > self.most and self:
            self.clear()
            new = list(met)
        if new:
            self.update(zip(new, self.compute(new), strict=True))
