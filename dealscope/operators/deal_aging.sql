-- Open deals on 2025-10-31 by normalized stage and age band of days since creation.
WITH d AS (
    SELECT CASE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g'))
                WHEN 'lead' THEN 'Lead' WHEN 'qualified' THEN 'Qualified' WHEN 'proposal' THEN 'Proposal'
                WHEN 'negotiation' THEN 'Negotiation' WHEN 'in progress' THEN 'In Progress'
                ELSE regexp_replace(stage, '^\s+|\s+$', '', 'g') END AS stage,
           deal_value, datediff('day', created_at, DATE '2025-10-31') AS age
    FROM deals
    WHERE (stage IS NULL OR lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) NOT IN ('closed won', 'closed lost'))
      AND created_at IS NOT NULL AND created_at <= DATE '2025-10-31'
), b AS (
    SELECT *, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
                   WHEN age <= 180 THEN '91-180' ELSE '181+' END AS age_band,
              CASE WHEN age <= 30 THEN 1 WHEN age <= 60 THEN 2 WHEN age <= 90 THEN 3
                   WHEN age <= 180 THEN 4 ELSE 5 END AS band_order
    FROM d
)
SELECT stage, age_band, band_order, count(*) AS deals, coalesce(sum(deal_value), 0) AS open_value,
       avg(age) AS avg_age_days
FROM b GROUP BY stage, age_band, band_order
