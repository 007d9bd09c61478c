WITH commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
links AS (SELECT repo_id, commit_id, unnest(parent_ids) AS parent_id, unnest(generate_series(0, len(parent_ids) - 1)) AS ord FROM commits)
SELECT repo_id, commit_id, CAST(ord AS INTEGER) AS ord, parent_id FROM links
