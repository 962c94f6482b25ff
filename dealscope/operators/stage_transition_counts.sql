-- Consecutive stage pairs over each deal's snapshot stage and its upserts in change order.
WITH u AS (SELECT DISTINCT * FROM deal_updates),
q AS (
    SELECT deal_id, stage, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS changed_at, CAST(NULL AS BIGINT) AS update_id
    FROM deals
    UNION ALL
    SELECT deal_id, stage, 1, changed_at, update_id FROM u WHERE lower(trim(op)) <> 'delete'
), n AS (
    SELECT deal_id, src, changed_at, update_id,
           coalesce(CASE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g'))
                         WHEN 'lead' THEN 'Lead' WHEN 'qualified' THEN 'Qualified' WHEN 'proposal' THEN 'Proposal'
                         WHEN 'negotiation' THEN 'Negotiation' WHEN 'closed won' THEN 'Closed Won'
                         WHEN 'closed lost' THEN 'Closed Lost' WHEN 'in progress' THEN 'In Progress'
                         ELSE regexp_replace(stage, '^\s+|\s+$', '', 'g') END, 'Unknown') AS s
    FROM q
), st AS (
    SELECT deal_id, lag(s) OVER (PARTITION BY deal_id ORDER BY src, changed_at, update_id) AS f, s AS t FROM n
)
SELECT f AS from_stage, t AS to_stage, count(*) AS transitions, count(DISTINCT deal_id) AS deals
FROM st WHERE f IS NOT NULL GROUP BY 1, 2
