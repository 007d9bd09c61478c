WITH commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
q(query) AS (SELECT * FROM (VALUES ('Merge branch'), ('Fix index'), ('naïve café'), ('Revert'), ('}')) v(query))
SELECT q.query, c.repo_id, c.commit_id FROM commits c JOIN q ON contains(c.message, q.query)
