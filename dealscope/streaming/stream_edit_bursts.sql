WITH edits AS (
    SELECT DISTINCT deal_id, update_id, changed_at FROM deal_updates WHERE ingested_at - changed_at <= INTERVAL 3 DAY),
marked AS (
    SELECT *, coalesce(changed_at - lag(changed_at) OVER w > INTERVAL 24 HOUR, true) AS starts FROM edits
    WINDOW w AS (PARTITION BY deal_id ORDER BY changed_at, update_id)),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY deal_id ORDER BY changed_at, update_id) AS nth FROM marked)
SELECT deal_id, min(changed_at) AS burst_start, max(changed_at) AS burst_end, count(*) AS edits
FROM numbered
GROUP BY deal_id, nth
