SELECT DISTINCT ON (repo_id) repo_id, commit_id FROM git_refs WHERE branch = 'HEAD'
