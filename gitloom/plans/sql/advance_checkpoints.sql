SELECT t.repo_id, t.name, coalesce(r.commit_id, t.stored) AS indexed_commit_id, t.priority
FROM (SELECT repo_id, name, arg_min_null(indexed_commit_id, priority) AS stored, min(priority) AS priority
      FROM tracked_branches GROUP BY repo_id, name) t
LEFT JOIN (SELECT DISTINCT repo_id, branch, commit_id FROM remote_refs) r ON r.repo_id = t.repo_id AND r.branch = t.name
