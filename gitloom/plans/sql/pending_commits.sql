SELECT repo_id, id FROM commit_queue GROUP BY repo_id, id
HAVING bool_or(state = 'NotIndexed') AND NOT bool_or(state = 'Indexed')
