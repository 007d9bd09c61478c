SELECT id, uri, path, sync_state, added_datetime, fetched_datetime, indexed_datetime FROM repositories
UNION ALL
SELECT sha1(uri) AS id, uri, coalesce(arg_min(path, request_id) FILTER (WHERE path IS NOT NULL), '/srv/indexer/repos/' || sha1(uri)) AS path,
  'NotCloned', TIMESTAMPTZ '2027-01-01 00:00:00+00', CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS TIMESTAMPTZ)
FROM repo_requests WHERE sha1(uri) NOT IN (SELECT id FROM repositories) GROUP BY uri
