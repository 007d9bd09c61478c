WITH req AS (SELECT sha1(uri) AS repo_id, request_id, unnest(CASE WHEN coalesce(len(branches), 0) > 0 THEN branches ELSE ['master'] END) AS name, unnest(generate_series(0, CASE WHEN coalesce(len(branches), 0) > 0 THEN len(branches) - 1 ELSE 0 END)) AS pos FROM repo_requests),
firstreq AS (SELECT repo_id, name, min((request_id, pos)) AS first FROM req WHERE name IS NOT NULL GROUP BY repo_id, name),
fresh AS (SELECT f.* FROM firstreq f WHERE NOT EXISTS (SELECT 1 FROM tracked_branches t WHERE t.repo_id = f.repo_id AND t.name = f.name)),
top AS (SELECT repo_id, max(priority) AS top FROM tracked_branches GROUP BY repo_id)
SELECT repo_id, name, indexed_commit_id, priority FROM tracked_branches
UNION ALL
SELECT f.repo_id, f.name, CAST(NULL AS VARCHAR), CAST(coalesce(t.top + 1, 0) + row_number() OVER (PARTITION BY f.repo_id ORDER BY f.first) - 1 AS INTEGER)
FROM fresh f LEFT JOIN top t ON t.repo_id = f.repo_id
