WITH states AS (
    SELECT deal_id, DATE '2025-10-31' AS entered, TIMESTAMP '0001-01-01' AS changed_at, -1 AS update_id, stage, created_at FROM deals
    UNION ALL
    SELECT DISTINCT deal_id, CAST(changed_at AT TIME ZONE 'UTC' AS DATE), changed_at AT TIME ZONE 'UTC', update_id, stage, created_at
    FROM deal_updates WHERE lower(op) = 'upsert'),
dated AS (
    SELECT *, first_value(created_at) OVER (PARTITION BY deal_id ORDER BY changed_at, update_id) AS created,
           lower(trim(stage, E' \t\n\r')) AS s
    FROM states),
counting AS (
    SELECT deal_id, greatest(1, coalesce(max(CASE s WHEN 'qualified' THEN 2 WHEN 'proposal' THEN 3 WHEN 'negotiation' THEN 4
                                                    WHEN 'closed won' THEN 5 ELSE 1 END) FILTER (entered - created <= 90), 1)) AS level,
           coalesce(last(s ORDER BY changed_at, update_id) FILTER (entered - created <= 90) = 'closed lost', false) AS lost
    FROM dated WHERE created BETWEEN DATE '2025-09-01' AND DATE '2025-09-30' GROUP BY deal_id),
steps(position, stage) AS (VALUES (1, 'Lead'), (2, 'Qualified'), (3, 'Proposal'), (4, 'Negotiation'), (5, 'Closed Won')),
counts AS (
    SELECT position, stage, count(deal_id) FILTER (level >= position) AS reached, count(deal_id) FILTER (level = position AND lost) AS lost
    FROM steps LEFT JOIN counting ON true GROUP BY position, stage)
SELECT position, stage, reached,
       CASE WHEN max(reached) OVER () > 0 THEN (2000 * reached + max(reached) OVER ()) // (2 * max(reached) OVER ()) / 10.0 END AS pct_of_leads, lost
FROM counts
ORDER BY position
