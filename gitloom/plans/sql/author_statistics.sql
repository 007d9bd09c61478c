WITH commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
authors AS (SELECT repo_id, count(DISTINCT author_email) AS repository_authors FROM commits GROUP BY repo_id)
SELECT c.repo_id, c.author_email, count(*) AS commits, count(DISTINCT c.author_name) AS authors, any_value(a.repository_authors) AS repository_authors
FROM commits c JOIN authors a ON a.repo_id = c.repo_id GROUP BY c.repo_id, c.author_email
