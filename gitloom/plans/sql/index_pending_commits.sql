WITH commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
pending AS (SELECT repo_id, id FROM commit_queue GROUP BY repo_id, id HAVING bool_or(state = 'NotIndexed') AND NOT bool_or(state = 'Indexed'))
SELECT repo_id, commit_id AS id, list_transform(parent_ids, lambda p: {'id': p}) AS parents, {'name': author_name, 'email': author_email} AS author, {'name': committer_name, 'email': committer_email} AS committer, (strftime(make_timestamp((epoch_seconds + offset_minutes * 60) * 1000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN offset_minutes < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(offset_minutes) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(offset_minutes) % 60 AS VARCHAR), 2, '0')) AS commit_date, message FROM commits c WHERE EXISTS (SELECT 1 FROM pending p WHERE p.repo_id = c.repo_id AND p.id = c.commit_id)
