SELECT DISTINCT repo_id, branch, path, changed_commit_id,
  CASE WHEN indexed_commit_id IS NULL OR indexed_commit_id <> changed_commit_id THEN changed_commit_id ELSE indexed_commit_id END AS indexed_commit_id
FROM file_queue
