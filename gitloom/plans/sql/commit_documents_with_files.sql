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
blobs AS (SELECT DISTINCT ON (blob_id) blob_id, content FROM git_blobs),
flags AS (SELECT blob_id, regexp_matches(substring(hex(content), 1, 16000), '^(?:..)*00') AS is_binary, octet_length(content) AS size FROM blobs),
ftext AS (SELECT DISTINCT d.repo_id, d.commit_id, d.status AS change_type, d.path, CASE WHEN d.new_id IS NOT NULL AND NOT fl.is_binary THEN decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(b.content), '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]|..'), lambda t: CASE WHEN regexp_full_match(t, '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), ''))) END AS text FROM diff d LEFT JOIN blobs b ON b.blob_id = d.new_id LEFT JOIN flags fl ON fl.blob_id = d.new_id),
files AS (SELECT repo_id, commit_id, list_sort(list({'change_type': change_type, 'path': path, 'text': text, 'keywords': CAST(NULL AS VARCHAR)})) AS files FROM ftext GROUP BY repo_id, commit_id)
SELECT c.repo_id, c.commit_id AS id, list_transform(parent_ids, lambda p: {'id': p}) AS parents, {'name': author_name, 'email': author_email} AS author, {'name': committer_name, 'email': committer_email} AS committer, (strftime(make_timestamp((epoch_seconds + offset_minutes * 60) * 1000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN offset_minutes < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(offset_minutes) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(offset_minutes) % 60 AS VARCHAR), 2, '0')) AS commit_date, message, coalesce(f.files, []) AS files FROM commits c LEFT JOIN files f ON f.repo_id = c.repo_id AND f.commit_id = c.commit_id
