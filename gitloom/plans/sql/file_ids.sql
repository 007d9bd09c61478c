SELECT DISTINCT repo_id, path, sha1(repo_id || path) AS id FROM file_queue
