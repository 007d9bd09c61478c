WITH RECURSIVE commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits),
nodes AS (SELECT DISTINCT repo_id, commit_id FROM git_commits),
links AS (SELECT repo_id, commit_id, unnest(parent_ids) AS parent_id, unnest(generate_series(0, len(parent_ids) - 1)) AS ord FROM commits),
edges AS (SELECT DISTINCT l.repo_id, l.commit_id AS src, l.parent_id AS dst FROM links l JOIN nodes n ON n.repo_id = l.repo_id AND n.commit_id = l.parent_id),
heads AS (SELECT DISTINCT t.repo_id, t.name, r.commit_id AS tip_id FROM (SELECT DISTINCT repo_id, name FROM tracked_branches) t JOIN remote_refs r ON r.repo_id = t.repo_id AND r.branch = t.name),
anc(repo_id, commit_id) AS (SELECT h.repo_id, h.tip_id FROM heads h JOIN nodes n ON n.repo_id = h.repo_id AND n.commit_id = h.tip_id UNION SELECT a.repo_id, e.dst FROM anc a JOIN edges e ON e.repo_id = a.repo_id AND e.src = a.commit_id),
starts AS (SELECT repo_id, indexed_commit_id AS commit_id FROM tracked_branches WHERE indexed_commit_id IS NOT NULL UNION SELECT repo_id, id FROM commit_queue),
old(repo_id, commit_id) AS (SELECT s.repo_id, s.commit_id FROM starts s JOIN nodes n ON n.repo_id = s.repo_id AND n.commit_id = s.commit_id UNION SELECT o.repo_id, e.dst FROM old o JOIN edges e ON e.repo_id = o.repo_id AND e.src = o.commit_id)
SELECT repo_id, commit_id FROM old EXCEPT SELECT repo_id, commit_id FROM anc
