WITH RECURSIVE commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
ent AS (SELECT DISTINCT ON (repo_id, tree_id, name) repo_id, tree_id, try(decode(name)) AS name, kind, object_id, mode FROM git_trees WHERE try(decode(name)) IS NOT NULL),
croots AS (SELECT DISTINCT repo_id, tree_id AS root FROM commits),
cflat(repo_id, root, path, kind, object_id, mode) AS (SELECT r.repo_id, r.root, e.name, e.kind, e.object_id, e.mode FROM croots r JOIN ent e ON e.repo_id = r.repo_id AND e.tree_id = r.root UNION ALL SELECT f.repo_id, f.root, f.path || '/' || e.name, e.kind, e.object_id, e.mode FROM cflat f JOIN ent e ON e.repo_id = f.repo_id AND e.tree_id = f.object_id WHERE f.kind = 'tree'),
cblobs AS (SELECT repo_id, root, path, object_id FROM cflat WHERE kind = 'blob'),
asked(query) AS (VALUES ('MAX_QUEUE'), ('café'), ('log::debug!')),
blobs AS (SELECT DISTINCT ON (blob_id) blob_id, hex(content) AS bytes FROM git_blobs),
found AS (SELECT b.blob_id, a.query FROM blobs b JOIN asked a ON regexp_matches(b.bytes, '^(?:..)*' || hex(encode(a.query))) WHERE NOT regexp_matches(substring(b.bytes, 1, 16000), '^(?:..)*00')),
updates AS (SELECT DISTINCT ON (u.update_id) u.*, c.tree_id FROM ref_updates u JOIN commits c ON c.repo_id = u.repo_id AND c.commit_id = u.commit_id JOIN tracked_branches t ON t.repo_id = u.repo_id AND t.name = u.branch),
steps AS (SELECT *, lag(tree_id) OVER (PARTITION BY repo_id, branch ORDER BY seq, update_id) AS old_tree FROM updates)
SELECT f.query, s.update_id, b.path, s.repo_id, s.branch, s.commit_id FROM steps s
JOIN cblobs b ON b.repo_id = s.repo_id AND b.root = s.tree_id JOIN found f ON f.blob_id = b.object_id
WHERE NOT EXISTS (SELECT 1 FROM cblobs o JOIN found g ON g.blob_id = o.object_id WHERE o.repo_id = s.repo_id AND o.root = s.old_tree AND o.path = b.path AND g.query = f.query)
