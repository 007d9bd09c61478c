WITH RECURSIVE commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
ent AS (SELECT DISTINCT ON (repo_id, tree_id, name) repo_id, tree_id, try(decode(name)) AS name, kind, object_id, mode FROM git_trees WHERE try(decode(name)) IS NOT NULL),
reach(repo_id, tree_id) AS (SELECT DISTINCT repo_id, tree_id FROM commits UNION SELECT e.repo_id, e.object_id FROM reach r JOIN ent e ON e.repo_id = r.repo_id AND e.tree_id = r.tree_id WHERE e.kind = 'tree')
SELECT e.repo_id, e.tree_id, e.name, e.kind, e.object_id, e.mode FROM ent e WHERE EXISTS (SELECT 1 FROM reach r WHERE r.repo_id = e.repo_id AND r.tree_id = e.tree_id)
