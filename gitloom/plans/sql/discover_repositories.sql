WITH RECURSIVE req AS (SELECT sha1(uri) AS repo_id, request_id, unnest(CASE WHEN coalesce(len(branches), 0) > 0 THEN branches ELSE ['master'] END) AS name, unnest(generate_series(0, CASE WHEN coalesce(len(branches), 0) > 0 THEN len(branches) - 1 ELSE 0 END)) AS pos FROM repo_requests),
firstreq AS (SELECT repo_id, name, min((request_id, pos)) AS first FROM req WHERE name IS NOT NULL GROUP BY repo_id, name),
freshb AS (SELECT f.* FROM firstreq f WHERE NOT EXISTS (SELECT 1 FROM tracked_branches t WHERE t.repo_id = f.repo_id AND t.name = f.name)),
topb AS (SELECT repo_id, max(priority) AS top FROM tracked_branches GROUP BY repo_id),
scope_ids AS (SELECT id FROM repositories UNION SELECT sha1(uri) FROM repo_requests),
branches AS (SELECT * FROM (SELECT repo_id, name, indexed_commit_id, priority FROM tracked_branches UNION ALL SELECT f.repo_id, f.name, CAST(NULL AS VARCHAR), CAST(coalesce(t.top + 1, 0) + row_number() OVER (PARTITION BY f.repo_id ORDER BY f.first) - 1 AS INTEGER) FROM freshb f LEFT JOIN topb t ON t.repo_id = f.repo_id) WHERE repo_id IN (SELECT id FROM scope_ids)),
commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
nodes AS (SELECT DISTINCT repo_id, commit_id FROM git_commits),
links AS (SELECT repo_id, commit_id, unnest(parent_ids) AS parent_id, unnest(generate_series(0, len(parent_ids) - 1)) AS ord FROM commits),
edges AS (SELECT DISTINCT l.repo_id, l.commit_id AS src, l.parent_id AS dst FROM links l JOIN nodes n ON n.repo_id = l.repo_id AND n.commit_id = l.parent_id),
heads AS (SELECT DISTINCT t.repo_id, t.name, r.commit_id AS tip_id FROM (SELECT DISTINCT repo_id, name FROM branches) t JOIN remote_refs r ON r.repo_id = t.repo_id AND r.branch = t.name),
anc(repo_id, commit_id) AS (SELECT h.repo_id, h.tip_id FROM heads h JOIN nodes n ON n.repo_id = h.repo_id AND n.commit_id = h.tip_id UNION SELECT a.repo_id, e.dst FROM anc a JOIN edges e ON e.repo_id = a.repo_id AND e.src = a.commit_id),
ckpairs AS (SELECT DISTINCT h.repo_id, h.name, h.tip_id, t.indexed_commit_id AS ck FROM heads h JOIN branches t ON t.repo_id = h.repo_id AND t.name = h.name JOIN nodes n1 ON n1.repo_id = h.repo_id AND n1.commit_id = h.tip_id JOIN nodes n2 ON n2.repo_id = h.repo_id AND n2.commit_id = t.indexed_commit_id),
walk(repo_id, name, ck, side, commit_id) AS (SELECT repo_id, name, ck, 't', tip_id FROM ckpairs UNION SELECT repo_id, name, ck, 'c', ck FROM ckpairs UNION SELECT w.repo_id, w.name, w.ck, w.side, e.dst FROM walk w JOIN edges e ON e.repo_id = w.repo_id AND e.src = w.commit_id),
common AS (SELECT repo_id, name, ck, commit_id FROM walk GROUP BY repo_id, name, ck, commit_id HAVING count(DISTINCT side) = 2),
stored AS (SELECT repo_id, id, bool_or(state = 'Indexed') AS done FROM commit_queue GROUP BY repo_id, id),
found AS (SELECT repo_id, commit_id FROM anc EXCEPT SELECT repo_id, commit_id FROM common),
keys AS (SELECT repo_id, id FROM stored UNION SELECT repo_id, commit_id FROM found)
SELECT k.repo_id, k.id, CASE WHEN s.done THEN 'Indexed' ELSE 'NotIndexed' END AS state
FROM keys k LEFT JOIN stored s ON s.repo_id = k.repo_id AND s.id = k.id
