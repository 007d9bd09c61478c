WITH commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
v(value) AS (SELECT * FROM (VALUES ('ci-bot@build.example.invalid'), ('saomve.joquten@example.net'), ('CI-Bot@build.example.invalid')) v(value))
SELECT DISTINCT v.value, c.repo_id, c.commit_id AS id FROM commits c JOIN v ON c.author_email = v.value
