WITH RECURSIVE nodes AS (SELECT DISTINCT repo_id, commit_id, parent_ids FROM git_commits),
links AS (SELECT DISTINCT repo_id, commit_id, unnest(parent_ids) AS parent_id FROM nodes),
tips AS (
  SELECT b.repo_id, b.name, r.commit_id, min(b.priority) AS priority
  FROM tracked_branches b JOIN remote_refs r ON r.repo_id = b.repo_id AND r.branch = b.name
  JOIN nodes n ON n.repo_id = r.repo_id AND n.commit_id = r.commit_id
  GROUP BY ALL),
mains AS (SELECT repo_id, arg_min(name, (priority IS NULL, priority, name)) AS base FROM tips GROUP BY repo_id),
walk AS (
  SELECT repo_id, name, commit_id FROM tips
  UNION
  SELECT w.repo_id, w.name, l.parent_id FROM walk w JOIN links l USING (repo_id, commit_id)
  JOIN nodes n ON n.repo_id = l.repo_id AND n.commit_id = l.parent_id),
pairs AS (SELECT t.repo_id, t.name, m.base FROM tips t JOIN mains m USING (repo_id))
SELECT p.repo_id, p.name, p.base,
  (SELECT count(*) FROM walk w WHERE w.repo_id = p.repo_id AND w.name = p.name
     AND w.commit_id NOT IN (SELECT commit_id FROM walk v WHERE v.repo_id = p.repo_id AND v.name = p.base)) AS ahead,
  (SELECT count(*) FROM walk w WHERE w.repo_id = p.repo_id AND w.name = p.base
     AND w.commit_id NOT IN (SELECT commit_id FROM walk v WHERE v.repo_id = p.repo_id AND v.name = p.name)) AS behind
FROM pairs p
