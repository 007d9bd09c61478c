WITH nodes AS (SELECT DISTINCT repo_id, commit_id FROM git_commits),
stored AS (SELECT repo_id, id, bool_or(state = 'Indexed') AS any_indexed, count(DISTINCT state) AS n_states, min(state) AS one_state FROM commit_queue GROUP BY repo_id, id)
SELECT s.repo_id, s.id, CASE WHEN s.any_indexed OR n.commit_id IS NOT NULL THEN 'Indexed'
  WHEN s.n_states = 1 THEN s.one_state ELSE 'NotIndexed' END AS state
FROM stored s LEFT JOIN nodes n ON n.repo_id = s.repo_id AND n.commit_id = s.id
