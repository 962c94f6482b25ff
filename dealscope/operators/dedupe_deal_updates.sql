-- The change feed with each update_id once.
SELECT DISTINCT * FROM deal_updates
