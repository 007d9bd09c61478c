SELECT t.repo_id, t.name, l.commit_id AS old_tip, r.commit_id AS new_tip,
  (l.commit_id IS NULL OR l.commit_id IS DISTINCT FROM r.commit_id) AS moved, r.commit_id IS NULL AS error
FROM (SELECT DISTINCT repo_id, name FROM tracked_branches) t
LEFT JOIN (SELECT DISTINCT repo_id, branch, commit_id FROM remote_refs) r ON r.repo_id = t.repo_id AND r.branch = t.name
LEFT JOIN (SELECT DISTINCT repo_id, branch, commit_id FROM git_refs) l ON l.repo_id = t.repo_id AND l.branch = t.name
