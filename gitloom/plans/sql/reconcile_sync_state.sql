WITH stored AS (SELECT id, bool_or(sync_state = 'Corrupted') AS was_corrupted, max(fetched_datetime) AS fetched FROM repositories GROUP BY id),
probe AS (SELECT repo_id, arg_max(present, probed_at) AS present, arg_max_null(readable, probed_at) AS readable FROM mirror_probes GROUP BY repo_id),
st AS (SELECT s.id, CASE WHEN s.was_corrupted OR (coalesce(p.present, false) AND p.readable = false) THEN 'Corrupted' WHEN coalesce(p.present, false) THEN 'Cloned' ELSE 'NotCloned' END AS sync_state, s.fetched FROM stored s LEFT JOIN probe p ON p.repo_id = s.id)
SELECT id, sync_state, CASE WHEN sync_state = 'Cloned' THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE fetched END AS fetched_datetime FROM st
