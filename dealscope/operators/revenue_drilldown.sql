-- Won revenue and deals at total, region and region-state level.
WITH j AS (
    SELECT a.region, a.state, d.deal_value
    FROM deals d JOIN accounts a ON d.client_id = a.client_id
    WHERE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won'
)
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS state,
       sum(deal_value) AS revenue, count(*) AS deals FROM j
UNION ALL
SELECT 'region', region, CAST(NULL AS VARCHAR), sum(deal_value), count(*) FROM j GROUP BY region
UNION ALL
SELECT 'state', region, state, sum(deal_value), count(*) FROM j GROUP BY region, state
