-- Monthly won revenue over the gap-filled month range, trailing twelve months and year-over-year.
WITH m AS (
    SELECT CAST(date_trunc('month', close_date) AS DATE) AS month, sum(deal_value) AS rev
    FROM deals
    WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won' AND close_date IS NOT NULL
    GROUP BY 1
), s AS (
    SELECT CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP),
                                       INTERVAL 1 MONTH)) AS DATE) AS month
    FROM m
), j AS (
    SELECT s.month, coalesce(m.rev, 0) AS revenue FROM s LEFT JOIN m ON s.month = m.month
), w AS (
    SELECT month, revenue,
           sum(revenue) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS trailing_12m,
           lag(revenue, 12) OVER (ORDER BY month) AS prev
    FROM j
), c AS (
    SELECT w.*, CAST((revenue - prev) * 100 AS HUGEINT) AS a, CAST(prev * 100 AS HUGEINT) AS b FROM w
)
SELECT month, revenue, trailing_12m,
       CASE WHEN b IS NULL OR b = 0 THEN NULL
            ELSE (CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END)
                 * ((2000 * abs(a) + abs(b)) // (2 * abs(b))) / 10.0 END AS yoy_pct
FROM c
ORDER BY month
