"""Content-derived identifiers.

A repository id is the hex SHA-1 of its URI exactly as given (no trimming or
case folding), and a file document id is the hex SHA-1 of the repository id
followed directly by the path.  The branch plays no part in a file id, so the
same path on two branches names one document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repo_id(uri: Column | str) -> Column:
    """Lower-case hex SHA-1 of the URI's UTF-8 bytes."""
    return F.sha1(_col(uri).cast("binary"))


def file_id(repo: Column | str, path: Column | str) -> Column:
    """Lower-case hex SHA-1 of ``repo_id || path`` with no separator."""
    return F.sha1(F.concat(_col(repo), _col(path)).cast("binary"))


def mirror_path(given_path: Column | str, rid: Column | str, data_dir: str) -> Column:
    """The mirror folder: a path given with the request, else ``<data_dir>/repos/<id>``."""
    default = F.concat(F.lit(data_dir.rstrip("/") + "/repos/"), _col(rid))
    return F.coalesce(_col(given_path), default)


def packed(c: Column | str) -> Column:
    """An id as bytes: 40 hex digits take 20, and any other text goes with 21 zero bytes at its end.

    Ids look random, so compression doesn't shorten their text where rows are shuffled.
    """
    text = _col(c)
    hexadecimal = text.rlike(r"\A[0-9a-f]{40}\z")
    return F.when(hexadecimal, F.unhex(text)).otherwise(F.concat(text.cast("binary"), F.lit(bytearray(21))))


def unpacked(c: Column | str) -> Column:
    """The id that ``packed`` has turned into bytes."""
    held = _col(c)
    size = F.octet_length(held)
    return F.when(size == 20, F.lower(F.hex(held))).otherwise(F.substring(held, F.lit(1), size - 21).cast("string"))
