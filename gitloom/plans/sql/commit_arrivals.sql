WITH RECURSIVE commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
nodes AS (SELECT DISTINCT repo_id, commit_id FROM git_commits),
links AS (SELECT repo_id, commit_id, unnest(parent_ids) AS parent_id, unnest(generate_series(0, len(parent_ids) - 1)) AS ord FROM commits),
edges AS (SELECT DISTINCT l.repo_id, l.commit_id AS src, l.parent_id AS dst FROM links l JOIN nodes n ON n.repo_id = l.repo_id AND n.commit_id = l.parent_id),
updates AS (SELECT DISTINCT ON (update_id) * FROM ref_updates),
brought(repo_id, update_id, commit_id) AS (SELECT u.repo_id, u.update_id, u.commit_id FROM updates u JOIN nodes n ON n.repo_id = u.repo_id AND n.commit_id = u.commit_id UNION SELECT b.repo_id, b.update_id, e.dst FROM brought b JOIN edges e ON e.repo_id = b.repo_id AND e.src = b.commit_id),
ranked AS (SELECT b.repo_id, b.commit_id, b.update_id, u.branch, u.pushed_at, row_number() OVER (PARTITION BY b.repo_id, b.commit_id ORDER BY u.pushed_at, b.update_id) AS rn FROM brought b JOIN updates u ON u.update_id = b.update_id)
SELECT r.repo_id, r.commit_id, r.update_id, r.branch, r.pushed_at, CAST(floor(epoch_us(r.pushed_at) / 1000000) AS BIGINT) - c.epoch_seconds AS wait_seconds
FROM ranked r JOIN commits c ON c.repo_id = r.repo_id AND c.commit_id = r.commit_id WHERE r.rn = 1
