SELECT DISTINCT repo_id, branch, path, changed_commit_id FROM file_queue
WHERE indexed_commit_id IS NULL OR indexed_commit_id <> changed_commit_id
