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
blobs AS (SELECT DISTINCT ON (blob_id) blob_id, content FROM git_blobs),
flags AS (SELECT blob_id, regexp_matches(substring(hex(content), 1, 16000), '^(?:..)*00') AS is_binary, octet_length(content) AS size FROM blobs),
prio AS (SELECT repo_id, name, min(priority) AS priority FROM tracked_branches GROUP BY repo_id, name),
cands AS (SELECT tb.repo_id, tb.name AS branch, tb.path, sha1(tb.repo_id || tb.path) AS id, tb.object_id, tb.tip_id, p.priority FROM tipblobs tb JOIN flags fl ON fl.blob_id = tb.object_id AND NOT fl.is_binary JOIN prio p ON p.repo_id = tb.repo_id AND p.name = tb.name),
wins AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_id, id ORDER BY priority DESC, branch DESC) AS rn FROM cands) WHERE rn = 1),
store AS (SELECT w.repo_id, w.id, w.path, w.branch, decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(b.content), '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|..'), lambda t: CASE WHEN regexp_full_match(t, '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), ''))) AS text, w.tip_id AS changed_commit_id FROM wins w JOIN blobs b ON b.blob_id = w.object_id),
ancb(repo_id, name, commit_id) AS (SELECT h.repo_id, h.name, h.tip_id FROM heads h JOIN nodes n ON n.repo_id = h.repo_id AND n.commit_id = h.tip_id UNION SELECT a.repo_id, a.name, e.dst FROM ancb a JOIN edges e ON e.repo_id = a.repo_id AND e.src = a.commit_id),
croots AS (SELECT DISTINCT repo_id, tree_id AS root FROM commits),
cflat(repo_id, root, path, kind, object_id, mode) AS (SELECT r.repo_id, r.root, e.name, e.kind, e.object_id, e.mode FROM croots r JOIN ent e ON e.repo_id = r.repo_id AND e.tree_id = r.root UNION ALL SELECT f.repo_id, f.root, f.path || '/' || e.name, e.kind, e.object_id, e.mode FROM cflat f JOIN ent e ON e.repo_id = f.repo_id AND e.tree_id = f.object_id WHERE f.kind = 'tree'),
cblobs AS (SELECT repo_id, root, path, object_id FROM cflat WHERE kind = 'blob'),
texts AS (SELECT b.blob_id, decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(b.content), '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|..'), lambda t: CASE WHEN regexp_full_match(t, '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), ''))) AS text FROM blobs b JOIN flags f ON f.blob_id = b.blob_id WHERE NOT f.is_binary),
blines AS (SELECT DISTINCT blob_id, unnest(string_split(text, chr(10))) AS line FROM texts),
paths AS (SELECT DISTINCT repo_id, path FROM wins),
held AS (SELECT DISTINCT c.repo_id, c.commit_id, b.path, b.object_id FROM commits c JOIN cblobs b ON b.repo_id = c.repo_id AND b.root = c.tree_id JOIN paths p ON p.repo_id = b.repo_id AND p.path = b.path),
cand AS (SELECT w.repo_id, w.id, w.path, l.line, c.commit_id, c.epoch_seconds, c.author_name, c.author_email FROM wins w JOIN blines l ON l.blob_id = w.object_id AND l.line <> '' JOIN ancb a ON a.repo_id = w.repo_id AND a.name = w.branch JOIN held h ON h.repo_id = w.repo_id AND h.commit_id = a.commit_id AND h.path = w.path JOIN blines x ON x.blob_id = h.object_id AND x.line = l.line JOIN commits c ON c.repo_id = a.repo_id AND c.commit_id = a.commit_id WHERE NOT EXISTS (SELECT 1 FROM edges e JOIN held p ON p.repo_id = e.repo_id AND p.commit_id = e.dst JOIN blines y ON y.blob_id = p.object_id WHERE e.repo_id = w.repo_id AND e.src = a.commit_id AND p.path = w.path AND y.line = l.line))
SELECT repo_id, id, line, path, commit_id, author_name, author_email FROM (SELECT *, row_number() OVER (PARTITION BY repo_id, id, line ORDER BY epoch_seconds DESC, commit_id DESC) AS rn FROM cand) WHERE rn = 1
