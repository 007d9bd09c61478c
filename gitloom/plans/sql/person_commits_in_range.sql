WITH commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
v(email) AS (SELECT * FROM (VALUES ('ci-bot@build.example.invalid'), ('saomve.joquten@example.net'), ('CI-Bot@build.example.invalid')) v(email))
SELECT DISTINCT v.email, c.repo_id, c.commit_id, (strftime(make_timestamp((c.epoch_seconds + c.offset_minutes * 60) * 1000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN c.offset_minutes < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(c.offset_minutes) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(c.offset_minutes) % 60 AS VARCHAR), 2, '0')) AS commit_date FROM commits c JOIN v ON c.author_email = v.email WHERE c.epoch_seconds BETWEEN 1420070400 AND 1483228799
