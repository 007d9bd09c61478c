WITH commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits)
SELECT DISTINCT t.repo_id, t.name, c.commit_id, (strftime(make_timestamp((epoch_seconds + offset_minutes * 60) * 1000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN offset_minutes < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(offset_minutes) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(offset_minutes) % 60 AS VARCHAR), 2, '0')) AS commit_date
FROM tracked_branches t JOIN remote_refs r ON r.repo_id = t.repo_id AND r.branch = t.name JOIN commits c ON c.repo_id = r.repo_id AND c.commit_id = r.commit_id
WHERE c.epoch_seconds < epoch(TIMESTAMP '2018-01-01 00:00:00')
