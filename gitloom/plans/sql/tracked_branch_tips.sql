SELECT t.repo_id, t.name, r.commit_id, r.commit_id IS NULL AS missing
FROM (SELECT DISTINCT repo_id, name FROM tracked_branches) t
LEFT JOIN (SELECT DISTINCT repo_id, branch, commit_id FROM git_refs) r ON r.repo_id = t.repo_id AND r.branch = t.name
