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
q(query) AS (SELECT * FROM (VALUES ('is_empty'), ('naïve café'), ('sync_fetch'), ('BatchFetchMerge'), ('{ }')) v(query)),
qg AS (SELECT query, len(gs) AS n_grams, unnest(gs) AS gram FROM (SELECT query, list_distinct(flatten(list_transform(coalesce(regexp_extract_all(query, '[\p{L}\p{Nd}]{3,}'), []), lambda r: flatten(list_transform(range(1, length(r) - 1), lambda i: CASE WHEN i + 3 <= length(r) THEN [substring(r, i, 3), substring(r, i, 4)] ELSE [substring(r, i, 3)] END))))) AS gs FROM q)),
occ AS (SELECT repo_id, id, CAST(len(g) AS BIGINT) AS field_length, unnest(g) AS gram FROM (SELECT repo_id, id, flatten(list_transform(coalesce(regexp_extract_all(text, '[\p{L}\p{Nd}]{3,}'), []), lambda r: flatten(list_transform(range(1, length(r) - 1), lambda i: CASE WHEN i + 3 <= length(r) THEN [substring(r, i, 3), substring(r, i, 4)] ELSE [substring(r, i, 3)] END)))) AS g FROM store)),
tf AS (SELECT gram, repo_id, id, count(*) AS tf, any_value(field_length) AS field_length FROM occ GROUP BY gram, repo_id, id),
df AS (SELECT gram, count(*) AS df FROM tf GROUP BY gram),
stats AS (SELECT count(*) AS n_docs, avg(field_length) AS avg_len FROM (SELECT DISTINCT repo_id, id, field_length FROM tf)),
scores AS (SELECT qg.query, t.repo_id, t.id, round(sum(ln(1 + (s.n_docs - d.df + 0.5) / (d.df + 0.5)) * t.tf * (1.2 + 1) / (t.tf + 1.2 * (1 - 0.75 + 0.75 * t.field_length / s.avg_len))), 6) AS score FROM tf t JOIN qg ON qg.gram = t.gram JOIN df d ON d.gram = t.gram CROSS JOIN stats s GROUP BY qg.query, t.repo_id, t.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, repo_id ASC, id ASC) AS rank FROM scores WHERE score > 0)
SELECT r.query, CAST(r.rank AS INTEGER) AS rank, r.repo_id, r.id, s.path, r.score FROM ranked r JOIN store s ON s.repo_id = r.repo_id AND s.id = r.id WHERE r.rank <= 10
