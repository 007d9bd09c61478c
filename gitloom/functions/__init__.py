"""Column expressions shared by the jobs: ids, dates, blob tests, grams, keywords.

All are built-in Spark expressions, so they run inside whole-stage codegen on
the JVM; none of them is a Python UDF.
"""

from gitloom.functions.blobs import decode_text, is_binary, is_valid_text
from gitloom.functions.dates import rfc3339
from gitloom.functions.ids import file_id, mirror_path, packed, repo_id, unpacked

__all__ = [
    "decode_text",
    "file_id",
    "is_binary",
    "is_valid_text",
    "mirror_path",
    "packed",
    "repo_id",
    "rfc3339",
    "unpacked",
]
