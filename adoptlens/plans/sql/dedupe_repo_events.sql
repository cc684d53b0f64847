-- One row per event id.
SELECT DISTINCT ON (event_id) event_id, created_at, repo_name, event_type, actor_id FROM repo_events
