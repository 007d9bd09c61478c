WITH commits AS (SELECT DISTINCT ON (repo_id, commit_id) * FROM git_commits)
SELECT repo_id, commit_id, flatten(list_transform(coalesce(regexp_extract_all(message, '[\p{L}\p{Nd}]{3,}'), []), lambda r: flatten(list_transform(range(1, length(r) - 1), lambda i: CASE WHEN i + 3 <= length(r) THEN [substring(r, i, 3), substring(r, i, 4)] ELSE [substring(r, i, 3)] END)))) AS grams FROM commits
