WITH c AS (SELECT repo_id, bool_or(state = 'Indexed') AS done FROM commit_queue GROUP BY repo_id, id),
f AS (SELECT repo_id, bool_or(coalesce(indexed_commit_id = changed_commit_id, false)) AS done FROM file_queue GROUP BY repo_id, branch, path),
u AS (SELECT repo_id, 'commits' AS stage, done FROM c UNION ALL SELECT repo_id, 'files' AS stage, done FROM f)
SELECT repo_id, stage, CAST(count_if(done) AS BIGINT) AS done, CAST(count_if(NOT done) AS BIGINT) AS pending,
  CAST(round(count_if(done) * 100.0 / count(*), 2) AS DOUBLE) AS percent
FROM u GROUP BY repo_id, stage
