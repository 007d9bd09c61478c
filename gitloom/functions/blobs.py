"""Blob classification and decoding.

A blob is binary when a zero byte occurs in its first 8,000 bytes (the empty
blob is text).  Text is decoded as UTF-8 with each maximal invalid subpart
replaced by one U+FFFD; everything else, byte-order mark and CR included, is
kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How many leading bytes are searched for a zero byte.
BINARY_PROBE_BYTES = 8000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_binary(content: Column | str) -> Column:
    head = F.substring(_col(content), 1, BINARY_PROBE_BYTES)
    return F.contains(head, F.lit(bytearray(b"\x00")))


def decode_text(content: Column | str) -> Column:
    return F.make_valid_utf8(_col(content).cast("string"))


def is_valid_text(content: Column | str) -> Column:
    return F.is_valid_utf8(_col(content).cast("string"))
