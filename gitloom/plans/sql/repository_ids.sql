SELECT uri, sha1(uri) AS id,
  coalesce(arg_min(path, request_id) FILTER (WHERE path IS NOT NULL), '/srv/indexer/repos/' || sha1(uri)) AS path
FROM repo_requests GROUP BY uri
