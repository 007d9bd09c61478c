SELECT q.request_id, r.id, r.path, r.sync_state FROM repo_requests q JOIN repositories r ON r.uri = q.uri
