WITH RECURSIVE held AS (SELECT DISTINCT repo_id, commit_id FROM git_commits),
counts AS (SELECT commit_id, count(*) AS n FROM held GROUP BY commit_id),
pairs AS (SELECT DISTINCT a.repo_id AS a, b.repo_id AS b FROM held a JOIN held b ON b.commit_id = a.commit_id),
family(repo_id, member) AS (SELECT a, b FROM pairs UNION SELECT f.repo_id, p.b FROM family f JOIN pairs p ON p.a = f.member),
sizes AS (SELECT repo_id, min(member) AS family_id, CAST(count(*) AS BIGINT) AS repositories FROM family GROUP BY repo_id)
SELECT s.repo_id, s.family_id, s.repositories, CAST(count(*) AS BIGINT) AS commits, CAST(count(*) FILTER (n = 1) AS BIGINT) AS own_commits FROM sizes s JOIN held h ON h.repo_id = s.repo_id JOIN counts c ON c.commit_id = h.commit_id GROUP BY ALL
