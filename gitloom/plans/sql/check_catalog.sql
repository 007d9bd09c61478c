SELECT 'repositories' AS table_name, 'bad_enum' AS problem, id AS key_text, sync_state AS value, CAST(1 AS BIGINT) AS count
FROM repositories WHERE sync_state IS NULL OR sync_state NOT IN ('NotCloned', 'Cloned', 'Corrupted')
UNION ALL SELECT 'commit_queue', 'bad_enum', concat_ws('/', repo_id, id), state, 1
FROM commit_queue WHERE state IS NULL OR state NOT IN ('Indexed', 'NotIndexed')
UNION ALL SELECT 'repositories', 'duplicate_key', id, NULL, count(*) FROM repositories GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'tracked_branches', 'duplicate_key', concat_ws('/', repo_id, name), NULL, count(*) FROM tracked_branches GROUP BY repo_id, name HAVING count(*) > 1
UNION ALL SELECT 'commit_queue', 'duplicate_key', concat_ws('/', repo_id, id), NULL, count(*) FROM commit_queue GROUP BY repo_id, id HAVING count(*) > 1
UNION ALL SELECT 'file_queue', 'duplicate_key', concat_ws('/', repo_id, branch, path), NULL, count(*) FROM file_queue GROUP BY repo_id, branch, path HAVING count(*) > 1
