WITH nodes AS (SELECT DISTINCT repo_id, commit_id FROM git_commits)
SELECT t.repo_id, t.name,
  CASE WHEN n.commit_id IS NOT NULL THEN t.indexed_commit_id END AS indexed_commit_id, t.priority
FROM tracked_branches t LEFT JOIN nodes n ON n.repo_id = t.repo_id AND n.commit_id = t.indexed_commit_id
