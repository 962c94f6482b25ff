-- Won revenue (null as 0), won deals and revenue per won deal for 2025; one row.
WITH w AS (
    SELECT deal_value FROM deals
    WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won'
      AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT coalesce(sum(coalesce(deal_value, 0)), 0) AS total_rev,
       count(*) AS total_deals,
       CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(coalesce(deal_value, 0)), 0) AS DOUBLE) / count(*)
            ELSE 0.0 END AS avg_deal
FROM w
