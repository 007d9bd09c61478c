WITH RECURSIVE commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
nodes AS (SELECT DISTINCT repo_id, commit_id FROM git_commits),
links AS (SELECT repo_id, commit_id, unnest(parent_ids) AS parent_id, unnest(generate_series(0, len(parent_ids) - 1)) AS ord FROM commits),
edges AS (SELECT DISTINCT l.repo_id, l.commit_id AS src, l.parent_id AS dst FROM links l JOIN nodes n ON n.repo_id = l.repo_id AND n.commit_id = l.parent_id),
heads AS (SELECT DISTINCT t.repo_id, t.name, r.commit_id AS tip_id FROM (SELECT DISTINCT repo_id, name FROM tracked_branches) t JOIN remote_refs r ON r.repo_id = t.repo_id AND r.branch = t.name),
rawent AS (SELECT DISTINCT ON (repo_id, tree_id, name) repo_id, tree_id, name, kind, object_id, mode FROM git_trees),
roots AS (SELECT DISTINCT h.repo_id, c.tree_id AS root FROM heads h JOIN commits c ON c.repo_id = h.repo_id AND c.commit_id = h.tip_id),
rflat(repo_id, root, path, kind, object_id, mode) AS (SELECT r.repo_id, r.root, e.name, e.kind, e.object_id, e.mode FROM roots r JOIN rawent e ON e.repo_id = r.repo_id AND e.tree_id = r.root UNION ALL SELECT f.repo_id, f.root, f.path || '\x2F'::BLOB || e.name, e.kind, e.object_id, e.mode FROM rflat f JOIN rawent e ON e.repo_id = f.repo_id AND e.tree_id = f.object_id WHERE f.kind = 'tree')
SELECT repo_id, root AS root_tree_id, path, kind, object_id, mode FROM rflat
