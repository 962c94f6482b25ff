WITH edits AS (SELECT DISTINCT *, changed_at AT TIME ZONE 'UTC' AS t FROM deal_updates),
moments(m, t) AS (VALUES (1, TIMESTAMP '2025-11-01'), (2, TIMESTAMP '2025-12-01')),
latest AS (
    SELECT m, e.*, row_number() OVER (PARTITION BY m, deal_id ORDER BY e.t DESC, update_id DESC) AS nth
    FROM moments JOIN edits e ON e.t <= moments.t),
states AS (
    SELECT m, deal_id, stage, deal_value FROM latest WHERE nth = 1 AND lower(op) = 'upsert'
    UNION ALL
    SELECT m, deal_id, stage, deal_value FROM deals CROSS JOIN moments
    WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.m = moments.m AND l.deal_id = deals.deal_id)),
marked AS (
    SELECT m, deal_id, coalesce(deal_value, 0) AS v, CASE lower(trim(stage, E' \t\n\r')) WHEN 'closed won' THEN 'won' WHEN 'closed lost' THEN 'lost' ELSE 'open' END AS s
    FROM states),
pairs AS (
    SELECT a.s AS s1, b.s AS s2, a.v AS v1, b.v AS v2
    FROM (SELECT * FROM marked WHERE m = 1) a FULL JOIN (SELECT * FROM marked WHERE m = 2) b USING (deal_id)),
moves AS (
    SELECT 1 AS position, v1 AS v FROM pairs WHERE s1 = 'open'
    UNION ALL SELECT 2, v2 FROM pairs WHERE s2 = 'open' AND s1 IS NULL
    UNION ALL SELECT 3, v2 FROM pairs WHERE s2 = 'open' AND s1 IN ('won', 'lost')
    UNION ALL SELECT 4, v2 - v1 FROM pairs WHERE s1 = 'open' AND s2 = 'open' AND v1 <> v2
    UNION ALL SELECT 5, -v1 FROM pairs WHERE s1 = 'open' AND s2 = 'won'
    UNION ALL SELECT 6, -v1 FROM pairs WHERE s1 = 'open' AND s2 = 'lost'
    UNION ALL SELECT 7, -v1 FROM pairs WHERE s1 = 'open' AND s2 IS NULL
    UNION ALL SELECT 8, v2 FROM pairs WHERE s2 = 'open'),
names(position, movement) AS (VALUES (1, 'open at start'), (2, 'added'), (3, 'reopened'), (4, 'revalued'), (5, 'won'), (6, 'lost'), (7, 'removed'), (8, 'open at end'))
SELECT position, movement, count(v) AS deals, coalesce(sum(v), 0) AS amount
FROM names LEFT JOIN moves USING (position)
GROUP BY position, movement
ORDER BY position
