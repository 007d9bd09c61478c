WITH asked AS (SELECT DISTINCT sha1(uri) AS repo_id, unnest(CASE WHEN coalesce(len(branches), 0) > 0 THEN branches ELSE ['master'] END) AS name FROM repo_requests)
SELECT t.repo_id, t.name, t.indexed_commit_id, t.priority FROM tracked_branches t JOIN asked a ON a.repo_id = t.repo_id AND a.name = t.name
