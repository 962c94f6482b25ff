-- Deals created in 2025 per normalized current stage, in pipeline order.
WITH s AS (
    SELECT CASE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g'))
                WHEN 'lead' THEN 'Lead' WHEN 'qualified' THEN 'Qualified' WHEN 'proposal' THEN 'Proposal'
                WHEN 'negotiation' THEN 'Negotiation' WHEN 'closed won' THEN 'Closed Won'
                WHEN 'closed lost' THEN 'Closed Lost' WHEN 'in progress' THEN 'In Progress'
                ELSE regexp_replace(stage, '^\s+|\s+$', '', 'g') END AS stage,
           deal_value
    FROM deals
    WHERE created_at BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT stage, count(*) AS deal_count, sum(deal_value) AS pipeline_value, avg(deal_value) AS avg_deal
FROM s
GROUP BY stage
ORDER BY CASE stage WHEN 'Lead' THEN 1 WHEN 'Qualified' THEN 2 WHEN 'Proposal' THEN 3
                    WHEN 'Negotiation' THEN 4 WHEN 'Closed Won' THEN 5 WHEN 'Closed Lost' THEN 6 ELSE 0 END,
         stage ASC NULLS FIRST
