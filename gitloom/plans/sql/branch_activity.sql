WITH RECURSIVE commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
nodes AS (SELECT DISTINCT repo_id, commit_id FROM git_commits),
links AS (SELECT repo_id, commit_id, unnest(parent_ids) AS parent_id, unnest(generate_series(0, len(parent_ids) - 1)) AS ord FROM commits),
edges AS (SELECT DISTINCT l.repo_id, l.commit_id AS src, l.parent_id AS dst FROM links l JOIN nodes n ON n.repo_id = l.repo_id AND n.commit_id = l.parent_id),
heads AS (SELECT DISTINCT t.repo_id, t.name, r.commit_id AS tip_id FROM (SELECT DISTINCT repo_id, name FROM tracked_branches) t JOIN remote_refs r ON r.repo_id = t.repo_id AND r.branch = t.name),
ancb(repo_id, name, commit_id) AS (SELECT h.repo_id, h.name, h.tip_id FROM heads h JOIN nodes n ON n.repo_id = h.repo_id AND n.commit_id = h.tip_id UNION SELECT a.repo_id, a.name, e.dst FROM ancb a JOIN edges e ON e.repo_id = a.repo_id AND e.src = a.commit_id)
SELECT a.repo_id, a.name, strftime(make_timestamp(c.epoch_seconds * 1000000), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS commits FROM ancb a JOIN commits c ON c.repo_id = a.repo_id AND c.commit_id = a.commit_id GROUP BY a.repo_id, a.name, month
