SELECT repo_id, id, state FROM commit_queue
WHERE repo_id NOT IN (SELECT id FROM repositories WHERE sync_state = 'Corrupted')
