WITH RECURSIVE commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
links AS (SELECT repo_id, commit_id, unnest(parent_ids) AS parent_id, unnest(generate_series(0, len(parent_ids) - 1)) AS ord FROM commits),
ent AS (SELECT DISTINCT ON (repo_id, tree_id, name) repo_id, tree_id, try(decode(name)) AS name, kind, object_id, mode FROM git_trees WHERE try(decode(name)) IS NOT NULL),
croots AS (SELECT DISTINCT repo_id, tree_id AS root FROM commits),
cflat(repo_id, root, path, kind, object_id, mode) AS (SELECT r.repo_id, r.root, e.name, e.kind, e.object_id, e.mode FROM croots r JOIN ent e ON e.repo_id = r.repo_id AND e.tree_id = r.root UNION ALL SELECT f.repo_id, f.root, f.path || '/' || e.name, e.kind, e.object_id, e.mode FROM cflat f JOIN ent e ON e.repo_id = f.repo_id AND e.tree_id = f.object_id WHERE f.kind = 'tree'),
cblobs AS (SELECT repo_id, root, path, object_id FROM cflat WHERE kind = 'blob'),
pairs AS (SELECT l.repo_id, l.commit_id, CAST(l.ord AS INTEGER) AS ord, l.parent_id, p.tree_id AS old_root, c.tree_id AS new_root FROM links l JOIN commits p ON p.repo_id = l.repo_id AND p.commit_id = l.parent_id JOIN commits c ON c.repo_id = l.repo_id AND c.commit_id = l.commit_id UNION ALL SELECT repo_id, commit_id, CAST(-1 AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), tree_id FROM commits WHERE len(parent_ids) = 0),
ob AS (SELECT p.repo_id, p.commit_id, p.ord, p.parent_id, b.path, b.object_id FROM pairs p JOIN cblobs b ON b.repo_id = p.repo_id AND b.root = p.old_root),
nb AS (SELECT p.repo_id, p.commit_id, p.ord, p.parent_id, b.path, b.object_id FROM pairs p JOIN cblobs b ON b.repo_id = p.repo_id AND b.root = p.new_root),
diff AS (SELECT coalesce(nb.repo_id, ob.repo_id) AS repo_id, coalesce(nb.commit_id, ob.commit_id) AS commit_id, coalesce(nb.ord, ob.ord) AS ord, coalesce(nb.parent_id, ob.parent_id) AS parent_id, coalesce(nb.path, ob.path) AS path, CASE WHEN ob.object_id IS NULL THEN 'Added' WHEN nb.object_id IS NULL THEN 'Deleted' ELSE 'Modified' END AS status, ob.object_id AS old_id, nb.object_id AS new_id FROM nb FULL OUTER JOIN ob ON nb.repo_id = ob.repo_id AND nb.commit_id = ob.commit_id AND nb.ord = ob.ord AND nb.path = ob.path WHERE ob.object_id IS NULL OR nb.object_id IS NULL OR ob.object_id <> nb.object_id),
changed AS (SELECT DISTINCT d.repo_id, d.commit_id, d.path FROM diff d JOIN commits c ON c.repo_id = d.repo_id AND c.commit_id = d.commit_id WHERE len(c.parent_ids) = 1),
totals AS (SELECT repo_id, path, count(*) AS n FROM changed GROUP BY repo_id, path),
pairs_of_paths AS (SELECT a.repo_id, a.path AS path_a, b.path AS path_b, count(*) AS together FROM changed a JOIN changed b ON b.repo_id = a.repo_id AND b.commit_id = a.commit_id AND a.path < b.path GROUP BY ALL HAVING count(*) >= 2)
SELECT p.repo_id, p.path_a, p.path_b, p.together, a.n AS changes_a, b.n AS changes_b FROM pairs_of_paths p
JOIN totals a ON a.repo_id = p.repo_id AND a.path = p.path_a JOIN totals b ON b.repo_id = p.repo_id AND b.path = p.path_b
