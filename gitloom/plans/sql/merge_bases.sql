WITH RECURSIVE commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
nodes AS (SELECT DISTINCT repo_id, commit_id FROM git_commits),
links AS (SELECT repo_id, commit_id, unnest(parent_ids) AS parent_id, unnest(generate_series(0, len(parent_ids) - 1)) AS ord FROM commits),
edges AS (SELECT DISTINCT l.repo_id, l.commit_id AS src, l.parent_id AS dst FROM links l JOIN nodes n ON n.repo_id = l.repo_id AND n.commit_id = l.parent_id),
heads AS (SELECT DISTINCT t.repo_id, t.name, r.commit_id AS tip_id FROM (SELECT DISTINCT repo_id, name FROM tracked_branches) t JOIN remote_refs r ON r.repo_id = t.repo_id AND r.branch = t.name),
ckpairs AS (SELECT DISTINCT h.repo_id, h.name, h.tip_id, t.indexed_commit_id AS ck FROM heads h JOIN tracked_branches t ON t.repo_id = h.repo_id AND t.name = h.name JOIN nodes n1 ON n1.repo_id = h.repo_id AND n1.commit_id = h.tip_id JOIN nodes n2 ON n2.repo_id = h.repo_id AND n2.commit_id = t.indexed_commit_id),
walk(repo_id, name, ck, side, commit_id) AS (SELECT repo_id, name, ck, 't', tip_id FROM ckpairs UNION SELECT repo_id, name, ck, 'c', ck FROM ckpairs UNION SELECT w.repo_id, w.name, w.ck, w.side, e.dst FROM walk w JOIN edges e ON e.repo_id = w.repo_id AND e.src = w.commit_id),
common AS (SELECT repo_id, name, ck, commit_id FROM walk GROUP BY repo_id, name, ck, commit_id HAVING count(DISTINCT side) = 2)
SELECT DISTINCT c.repo_id, c.name, c.commit_id AS base_id FROM common c
WHERE NOT EXISTS (SELECT 1 FROM common c2 JOIN edges e ON e.repo_id = c2.repo_id AND e.src = c2.commit_id
  WHERE c2.repo_id = c.repo_id AND c2.name = c.name AND c2.ck = c.ck AND e.dst = c.commit_id)
