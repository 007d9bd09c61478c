"""Count tokens without writing them out.

The tokenizer is run as a transducer that emits counts in place of tokens. It
drops white space and never joins text across it, so between two words it is
always in the same state. A transition reads one whole word and carries the
number of tokens that the word emits; transitions are compiled when a word is
first met. Words of plain Latin letters, digits and punctuation are compiled
from the tokenizer's merge table; whatever else a text may hold is compiled by
asking the tokenizer itself.

A text is read in chunks that may cut through words. What a chunk does to the
state is summed up by its ``Span``: the open word at its start, the tokens of the
whole words inside, and the open word at its end. Spans compose associatively,
so the counts of a text follow from a scan over its chunks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.llm.shared import WordMemory, table

#: Characters of a chunk.
CHUNK = 1 << 16

#: Words whose lower case and normal form are plain: ASCII and the letters of Latin-1.
PLAIN = regex.compile(r"[!-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]*")
#: How the tokenizer splits a word before merging.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Ends each part; it stands for the tokenizer's own mark and occurs in no plain word.
END = "\x01"


class Span(NamedTuple):
    """``tail`` is None if the chunk has no white space: it is then part of one word."""

    head: str
    tokens: int
    tail: str | None


def byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(rest)}


def merge_table(path: str):
    """The tokenizer's merges over bytes, with ``END`` in place of its end-of-word suffix."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters, suffix = byte_letters(), model["end_of_word_suffix"]
    ranks = {bytes([b]): b for b in range(256)}
    ranks |= {bytes([b]) + END.encode(): 256 + b for b in range(256)}
    for merge in model["merges"]:
        token = "".join(merge.split(" ") if isinstance(merge, str) else merge)
        body = bytes(letters[c] for c in token.removesuffix(suffix))
        ranks.setdefault(body + END.encode() * token.endswith(suffix), len(ranks))
    return tiktoken.Encoding("merges", pat_str=f"[^{END}]*{END}", mergeable_ranks=ranks, special_tokens={})


class Transducer:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = merge_table(path)
        self.emitted = WordMemory(self._compile)

    def _compile(self, words: list[str]) -> list[int]:
        merged, counts = self.merges.encode_ordinary, []
        for word in words:
            if PLAIN.fullmatch(word) and "<|" not in word:
                counts.append(len(merged("".join(p + END for p in PARTS.findall(word.lower())))))
            else:
                counts.append(len(self.tokenizer.encode(word, add_special_tokens=False)))
        return counts

    def span(self, chunk: str) -> Span:
        words = chunk.replace("\n", " ").split(" ")
        if len(words) == 1:
            return Span(chunk, 0, None)
        inside = words[1:-1]
        self.emitted.learn(inside)
        return Span(words[0], sum(map(self.emitted.__getitem__, inside)), words[-1])

    def word(self, word: str) -> int:
        if word not in self.emitted:
            self.emitted.learn([word])
        return self.emitted[word]

    def compose(self, a: Span, b: Span) -> Span:
        if a.tail is None:
            return Span(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return Span(a.head, a.tokens, a.tail + b.head)
        return Span(a.head, a.tokens + self.word(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        spans = [self.span(text[at : at + chunk]) for at in range(0, len(text), chunk)]
        whole = reduce(self.compose, spans, Span("", 0, None))
        return self.word(whole.head) + whole.tokens + self.word(whole.tail or "")


_LOADED: dict[str, Transducer] = {}


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Size every text of ``docs`` (doc_id long, text string) in bytes and tokens.

    ``tokenizer`` is the path of a tokenizer that drops white space. Counts are
    those of the tokenizer over the whole text, without added tokens. A null
    text has no bytes and no tokens. Returns doc_id, n_bytes, n_tokens and
    over_limit, one row per input row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _LOADED:
            _LOADED[tokenizer] = Transducer(tokenizer)
        count = _LOADED[tokenizer].count
        for batch in batches:
            counts = [count(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    docs = docs.toDF("doc_id", "text")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and word-level BPE tokens of every document, and which exceed 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(table(spark, sf_dir, "documents").select("doc_id", "text"), path)
