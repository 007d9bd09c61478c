"""gitloom: index and search source code and git history with Spark.

Git objects (commits, trees, blobs, refs) and the indexer's state (repositories,
tracked branches, commit and file queues) are plain DataFrames.  Reachability,
merge bases, tree diffs, documents, the n-gram index and search are Spark jobs
over whole tables, keyed by repository so that many repositories run at once.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
