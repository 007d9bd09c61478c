WITH commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits)
SELECT repo_id, commit_id, (strftime(make_timestamp((epoch_seconds + offset_minutes * 60) * 1000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN offset_minutes < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(offset_minutes) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(offset_minutes) % 60 AS VARCHAR), 2, '0')) AS commit_date FROM commits
