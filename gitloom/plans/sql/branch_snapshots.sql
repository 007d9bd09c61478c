WITH RECURSIVE commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
nodes AS (SELECT DISTINCT repo_id, commit_id FROM git_commits),
links AS (SELECT repo_id, commit_id, unnest(parent_ids) AS parent_id, unnest(generate_series(0, len(parent_ids) - 1)) AS ord FROM commits),
edges AS (SELECT DISTINCT l.repo_id, l.commit_id AS src, l.parent_id AS dst FROM links l JOIN nodes n ON n.repo_id = l.repo_id AND n.commit_id = l.parent_id),
heads AS (SELECT DISTINCT t.repo_id, t.name, r.commit_id AS tip_id FROM (SELECT DISTINCT repo_id, name FROM tracked_branches) t JOIN remote_refs r ON r.repo_id = t.repo_id AND r.branch = t.name),
ckfirst AS (SELECT repo_id, name, indexed_commit_id AS ck FROM (SELECT *, row_number() OVER (PARTITION BY repo_id, name ORDER BY priority ASC NULLS LAST, indexed_commit_id ASC NULLS LAST) AS rn FROM tracked_branches) WHERE rn = 1),
ent AS (SELECT DISTINCT ON (repo_id, tree_id, name) repo_id, tree_id, try(decode(name)) AS name, kind, object_id, mode FROM git_trees WHERE try(decode(name)) IS NOT NULL),
tiproots AS (SELECT DISTINCT h.repo_id, h.name, h.tip_id, c.tree_id AS root FROM heads h JOIN commits c ON c.repo_id = h.repo_id AND c.commit_id = h.tip_id),
ckroots AS (SELECT DISTINCT k.repo_id, k.name, c.tree_id AS root FROM ckfirst k JOIN commits c ON c.repo_id = k.repo_id AND c.commit_id = k.ck),
allroots AS (SELECT repo_id, root FROM tiproots UNION SELECT repo_id, root FROM ckroots),
flat(repo_id, root, path, kind, object_id, mode) AS (SELECT r.repo_id, r.root, e.name, e.kind, e.object_id, e.mode FROM allroots r JOIN ent e ON e.repo_id = r.repo_id AND e.tree_id = r.root UNION ALL SELECT f.repo_id, f.root, f.path || '/' || e.name, e.kind, e.object_id, e.mode FROM flat f JOIN ent e ON e.repo_id = f.repo_id AND e.tree_id = f.object_id WHERE f.kind = 'tree'),
tipblobs AS (SELECT t.repo_id, t.name, t.tip_id, f.path, f.object_id, f.mode FROM tiproots t JOIN flat f ON f.repo_id = t.repo_id AND f.root = t.root WHERE f.kind = 'blob'),
ckblobs AS (SELECT k.repo_id, k.name, f.path, f.object_id FROM ckroots k JOIN flat f ON f.repo_id = k.repo_id AND f.root = k.root WHERE f.kind = 'blob'),
fresh AS (SELECT repo_id, name FROM tracked_branches GROUP BY repo_id, name HAVING count(indexed_commit_id) = 0)
SELECT t.repo_id, t.name, t.path, t.object_id, t.mode, t.tip_id FROM tipblobs t JOIN fresh f ON f.repo_id = t.repo_id AND f.name = t.name
