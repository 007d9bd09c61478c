WITH RECURSIVE commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
cdocs AS (SELECT repo_id, commit_id AS id, message FROM commits),
q(query) AS (SELECT * FROM (VALUES ('Merge branch'), ('Fix index'), ('naïve café'), ('Revert'), ('}')) v(query)),
qg AS (SELECT query, len(gs) AS n_grams, unnest(gs) AS gram FROM (SELECT query, list_distinct(flatten(list_transform(coalesce(regexp_extract_all(query, '[\p{L}\p{Nd}]{3,}'), []), lambda r: flatten(list_transform(range(1, length(r) - 1), lambda i: CASE WHEN i + 3 <= length(r) THEN [substring(r, i, 3), substring(r, i, 4)] ELSE [substring(r, i, 3)] END))))) AS gs FROM q)),
occ AS (SELECT repo_id, id, CAST(len(g) AS BIGINT) AS field_length, unnest(g) AS gram FROM (SELECT repo_id, id, flatten(list_transform(coalesce(regexp_extract_all(message, '[\p{L}\p{Nd}]{3,}'), []), lambda r: flatten(list_transform(range(1, length(r) - 1), lambda i: CASE WHEN i + 3 <= length(r) THEN [substring(r, i, 3), substring(r, i, 4)] ELSE [substring(r, i, 3)] END)))) AS g FROM cdocs)),
tf AS (SELECT gram, repo_id, id, count(*) AS tf, any_value(field_length) AS field_length FROM occ GROUP BY gram, repo_id, id),
df AS (SELECT gram, count(*) AS df FROM tf GROUP BY gram),
stats AS (SELECT count(*) AS n_docs, avg(field_length) AS avg_len FROM (SELECT DISTINCT repo_id, id, field_length FROM tf)),
scores AS (SELECT qg.query, t.repo_id, t.id, round(sum(ln(1 + (s.n_docs - d.df + 0.5) / (d.df + 0.5)) * t.tf * (1.2 + 1) / (t.tf + 1.2 * (1 - 0.75 + 0.75 * t.field_length / s.avg_len))), 6) AS score FROM tf t JOIN qg ON qg.gram = t.gram JOIN df d ON d.gram = t.gram CROSS JOIN stats s GROUP BY qg.query, t.repo_id, t.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, repo_id ASC, id ASC) AS rank FROM scores WHERE score > 0)
SELECT query, CAST(rank AS INTEGER) AS rank, repo_id, id AS commit_id, score FROM ranked WHERE rank <= 10
