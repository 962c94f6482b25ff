-- Open pipeline by expected close month (October to December 2025) against the target still to win.
WITH s AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH))
                AS DATE) AS month
), d AS (
    SELECT CAST(date_trunc('month', close_date) AS DATE) AS month, close_date, deal_value,
           lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) AS sk
    FROM deals WHERE close_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
), f AS (
    SELECT month,
           count(*) FILTER (WHERE sk IS NULL OR sk NOT IN ('closed won', 'closed lost')) AS open_deals,
           sum(deal_value) FILTER (WHERE sk IS NULL OR sk NOT IN ('closed won', 'closed lost')) AS open_value,
           sum(deal_value) FILTER (WHERE sk = 'closed won' AND close_date <= DATE '2025-10-31') AS won_sum
    FROM d GROUP BY month
), j AS (
    SELECT s.month, t.target, coalesce(f.won_sum, 0) AS won_to_date, coalesce(f.open_deals, 0) AS open_deals,
           coalesce(f.open_value, 0) AS open_value, t.target - coalesce(f.won_sum, 0) AS remaining_target
    FROM s LEFT JOIN f ON s.month = f.month LEFT JOIN targets t ON t.month = s.month
), c AS (
    SELECT j.*, CAST(open_value * 100 AS HUGEINT) AS a, CAST(remaining_target * 100 AS HUGEINT) AS b FROM j
)
SELECT month, target, won_to_date, open_deals, open_value, remaining_target,
       CASE WHEN b IS NULL OR b <= 0 THEN NULL ELSE ((2000 * abs(a) + b) // (2 * b)) * (CASE WHEN a < 0 THEN -1 ELSE 1 END) / 10.0 END
           AS coverage_pct
FROM c ORDER BY month
