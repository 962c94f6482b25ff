-- Each month of 2025: won revenue, the month's target and exact attainment.
WITH s AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH))
                AS DATE) AS month
), m AS (
    SELECT CAST(date_trunc('month', close_date) AS DATE) AS month, sum(deal_value) AS rev
    FROM deals
    WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won'
      AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY 1
), j AS (
    SELECT s.month, coalesce(m.rev, 0) AS revenue, t.target
    FROM s LEFT JOIN m ON s.month = m.month LEFT JOIN targets t ON t.month = s.month
), c AS (
    SELECT j.*, CAST(revenue * 100 AS HUGEINT) AS a, CAST(target * 100 AS HUGEINT) AS b FROM j
)
SELECT month, revenue, target,
       CASE WHEN b IS NULL OR b = 0 THEN NULL
            ELSE (CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END)
                 * ((2000 * abs(a) + abs(b)) // (2 * abs(b))) / 10.0 END AS attainment_pct
FROM c
ORDER BY month
