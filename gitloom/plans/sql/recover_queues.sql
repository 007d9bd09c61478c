WITH RECURSIVE nodes AS (SELECT DISTINCT repo_id, commit_id, parent_ids FROM git_commits),
links AS (SELECT DISTINCT repo_id, commit_id, unnest(parent_ids) AS parent_id FROM nodes),
walk AS (
  SELECT n.repo_id, n.commit_id, true AS indexed FROM nodes n
  JOIN tracked_branches b ON b.repo_id = n.repo_id AND b.indexed_commit_id = n.commit_id
  UNION
  SELECT n.repo_id, n.commit_id, false FROM nodes n JOIN remote_refs r USING (repo_id, commit_id)
  JOIN tracked_branches b ON b.repo_id = r.repo_id AND b.name = r.branch
  UNION
  SELECT w.repo_id, l.parent_id, w.indexed FROM walk w JOIN links l USING (repo_id, commit_id)
  JOIN nodes n ON n.repo_id = l.repo_id AND n.commit_id = l.parent_id)
SELECT repo_id, commit_id AS id, CASE WHEN bool_or(indexed) THEN 'Indexed' ELSE 'NotIndexed' END AS state
FROM walk GROUP BY repo_id, commit_id
