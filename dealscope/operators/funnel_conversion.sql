-- Deals created in 2025 that reached at least each funnel stage, with exact share of leads.
WITH d AS (
    SELECT CASE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g'))
                WHEN 'qualified' THEN 2 WHEN 'proposal' THEN 3 WHEN 'negotiation' THEN 4
                WHEN 'closed won' THEN 5 ELSE 1 END AS lvl
    FROM deals WHERE created_at BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), s(position, stage) AS (
    VALUES (1, 'Lead'), (2, 'Qualified'), (3, 'Proposal'), (4, 'Negotiation'), (5, 'Closed Won')
), r AS (
    SELECT s.position, s.stage, (SELECT count(*) FROM d WHERE d.lvl >= s.position) AS reached FROM s
), l AS (SELECT reached AS leads FROM r WHERE position = 1)
SELECT position, stage, reached,
       CASE WHEN leads = 0 THEN NULL ELSE ((2000 * reached + leads) // (2 * leads)) / 10.0 END AS pct_of_leads
FROM r, l
ORDER BY position
