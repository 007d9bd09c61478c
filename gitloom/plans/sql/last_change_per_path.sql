WITH RECURSIVE commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
nodes AS (SELECT DISTINCT repo_id, commit_id FROM git_commits),
links AS (SELECT repo_id, commit_id, unnest(parent_ids) AS parent_id, unnest(generate_series(0, len(parent_ids) - 1)) AS ord FROM commits),
edges AS (SELECT DISTINCT l.repo_id, l.commit_id AS src, l.parent_id AS dst FROM links l JOIN nodes n ON n.repo_id = l.repo_id AND n.commit_id = l.parent_id),
heads AS (SELECT DISTINCT t.repo_id, t.name, r.commit_id AS tip_id FROM (SELECT DISTINCT repo_id, name FROM tracked_branches) t JOIN remote_refs r ON r.repo_id = t.repo_id AND r.branch = t.name),
ent AS (SELECT DISTINCT ON (repo_id, tree_id, name) repo_id, tree_id, try(decode(name)) AS name, kind, object_id, mode FROM git_trees WHERE try(decode(name)) IS NOT NULL),
ckfirst AS (SELECT repo_id, name, indexed_commit_id AS ck FROM (SELECT *, row_number() OVER (PARTITION BY repo_id, name ORDER BY priority ASC NULLS LAST, indexed_commit_id ASC NULLS LAST) AS rn FROM tracked_branches) WHERE rn = 1),
tiproots AS (SELECT DISTINCT h.repo_id, h.name, h.tip_id, c.tree_id AS root FROM heads h JOIN commits c ON c.repo_id = h.repo_id AND c.commit_id = h.tip_id),
ckroots AS (SELECT DISTINCT k.repo_id, k.name, c.tree_id AS root FROM ckfirst k JOIN commits c ON c.repo_id = k.repo_id AND c.commit_id = k.ck),
allroots AS (SELECT repo_id, root FROM tiproots UNION SELECT repo_id, root FROM ckroots),
flat(repo_id, root, path, kind, object_id, mode) AS (SELECT r.repo_id, r.root, e.name, e.kind, e.object_id, e.mode FROM allroots r JOIN ent e ON e.repo_id = r.repo_id AND e.tree_id = r.root UNION ALL SELECT f.repo_id, f.root, f.path || '/' || e.name, e.kind, e.object_id, e.mode FROM flat f JOIN ent e ON e.repo_id = f.repo_id AND e.tree_id = f.object_id WHERE f.kind = 'tree'),
tipblobs AS (SELECT t.repo_id, t.name, t.tip_id, f.path, f.object_id, f.mode FROM tiproots t JOIN flat f ON f.repo_id = t.repo_id AND f.root = t.root WHERE f.kind = 'blob'),
ckblobs AS (SELECT k.repo_id, k.name, f.path, f.object_id FROM ckroots k JOIN flat f ON f.repo_id = k.repo_id AND f.root = k.root WHERE f.kind = 'blob'),
ancb(repo_id, name, commit_id) AS (SELECT h.repo_id, h.name, h.tip_id FROM heads h JOIN nodes n ON n.repo_id = h.repo_id AND n.commit_id = h.tip_id UNION SELECT a.repo_id, a.name, e.dst FROM ancb a JOIN edges e ON e.repo_id = a.repo_id AND e.src = a.commit_id),
croots AS (SELECT DISTINCT repo_id, tree_id AS root FROM commits),
cflat(repo_id, root, path, kind, object_id, mode) AS (SELECT r.repo_id, r.root, e.name, e.kind, e.object_id, e.mode FROM croots r JOIN ent e ON e.repo_id = r.repo_id AND e.tree_id = r.root UNION ALL SELECT f.repo_id, f.root, f.path || '/' || e.name, e.kind, e.object_id, e.mode FROM cflat f JOIN ent e ON e.repo_id = f.repo_id AND e.tree_id = f.object_id WHERE f.kind = 'tree'),
cblobs AS (SELECT repo_id, root, path, object_id FROM cflat WHERE kind = 'blob'),
pairs AS (SELECT l.repo_id, l.commit_id, CAST(l.ord AS INTEGER) AS ord, l.parent_id, p.tree_id AS old_root, c.tree_id AS new_root FROM links l JOIN commits p ON p.repo_id = l.repo_id AND p.commit_id = l.parent_id JOIN commits c ON c.repo_id = l.repo_id AND c.commit_id = l.commit_id UNION ALL SELECT repo_id, commit_id, CAST(-1 AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), tree_id FROM commits WHERE len(parent_ids) = 0),
ob AS (SELECT p.repo_id, p.commit_id, p.ord, p.parent_id, b.path, b.object_id FROM pairs p JOIN cblobs b ON b.repo_id = p.repo_id AND b.root = p.old_root),
nb AS (SELECT p.repo_id, p.commit_id, p.ord, p.parent_id, b.path, b.object_id FROM pairs p JOIN cblobs b ON b.repo_id = p.repo_id AND b.root = p.new_root),
diff AS (SELECT coalesce(nb.repo_id, ob.repo_id) AS repo_id, coalesce(nb.commit_id, ob.commit_id) AS commit_id, coalesce(nb.ord, ob.ord) AS ord, coalesce(nb.parent_id, ob.parent_id) AS parent_id, coalesce(nb.path, ob.path) AS path, CASE WHEN ob.object_id IS NULL THEN 'Added' WHEN nb.object_id IS NULL THEN 'Deleted' ELSE 'Modified' END AS status, ob.object_id AS old_id, nb.object_id AS new_id FROM nb FULL OUTER JOIN ob ON nb.repo_id = ob.repo_id AND nb.commit_id = ob.commit_id AND nb.ord = ob.ord AND nb.path = ob.path WHERE ob.object_id IS NULL OR nb.object_id IS NULL OR ob.object_id <> nb.object_id),
need AS (SELECT repo_id, commit_id, count(*) AS need FROM pairs GROUP BY repo_id, commit_id),
changed AS (SELECT d.repo_id, d.commit_id, d.path, max(d.new_id) AS new_id FROM diff d JOIN need n ON n.repo_id = d.repo_id AND n.commit_id = d.commit_id GROUP BY d.repo_id, d.commit_id, d.path, n.need HAVING count(DISTINCT d.ord) = n.need),
lastc AS (SELECT * FROM (SELECT tb.repo_id, tb.name, tb.path, c.commit_id, cm.epoch_seconds, cm.offset_minutes, row_number() OVER (PARTITION BY tb.repo_id, tb.name, tb.path ORDER BY cm.epoch_seconds DESC, c.commit_id DESC) AS rn FROM tipblobs tb JOIN changed c ON c.repo_id = tb.repo_id AND c.path = tb.path AND c.new_id = tb.object_id JOIN ancb a ON a.repo_id = tb.repo_id AND a.name = tb.name AND a.commit_id = c.commit_id JOIN commits cm ON cm.repo_id = c.repo_id AND cm.commit_id = c.commit_id) WHERE rn = 1)
SELECT repo_id, name, path, commit_id AS changed_commit_id, (strftime(make_timestamp((epoch_seconds + offset_minutes * 60) * 1000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN offset_minutes < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(offset_minutes) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(offset_minutes) % 60 AS VARCHAR), 2, '0')) AS changed_date FROM lastc
