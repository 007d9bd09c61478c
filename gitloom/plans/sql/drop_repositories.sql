WITH gone AS (SELECT DISTINCT id FROM repositories WHERE sync_state = 'Deleted')
SELECT 'repositories' AS table_name, id AS key_text FROM repositories WHERE id NOT IN (SELECT id FROM gone)
UNION ALL SELECT 'tracked_branches', concat_ws('/', repo_id, name) FROM tracked_branches WHERE repo_id NOT IN (SELECT id FROM gone)
UNION ALL SELECT 'commit_queue', concat_ws('/', repo_id, id) FROM commit_queue WHERE repo_id NOT IN (SELECT id FROM gone)
UNION ALL SELECT 'file_queue', concat_ws('/', repo_id, branch, path) FROM file_queue WHERE repo_id NOT IN (SELECT id FROM gone)
