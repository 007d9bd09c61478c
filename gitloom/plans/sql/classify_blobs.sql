WITH blobs AS (SELECT DISTINCT ON (blob_id) blob_id, content FROM git_blobs),
flags AS (SELECT blob_id, regexp_matches(substring(hex(content), 1, 16000), '^(?:..)*00') AS is_binary, octet_length(content) AS size FROM blobs)
SELECT blob_id, is_binary, CAST(size AS BIGINT) AS size FROM flags
