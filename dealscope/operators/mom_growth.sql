-- Monthly won revenue against the previous listed month (null month first), exact growth.
WITH m AS (
    SELECT strftime(close_date, '%Y-%m') AS month, sum(deal_value) AS revenue
    FROM deals
    WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won'
    GROUP BY 1
), l AS (
    SELECT month, revenue, lag(revenue) OVER (ORDER BY month ASC NULLS FIRST) AS prev FROM m
), c AS (
    SELECT *, CAST((revenue - prev) * 100 AS HUGEINT) AS a, CAST(prev * 100 AS HUGEINT) AS b FROM l
)
SELECT month, revenue, prev AS prev_month_rev,
       CASE WHEN a IS NULL OR b IS NULL OR b = 0 THEN NULL
            ELSE (CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END)
                 * ((2000 * abs(a) + abs(b)) // (2 * abs(b))) / 10.0 END AS mom_growth_pct
FROM c
ORDER BY month ASC NULLS FIRST
