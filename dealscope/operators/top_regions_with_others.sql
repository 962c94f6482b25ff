-- Top five account regions by 2025 won revenue, then Others; bar length relative to the largest row.
WITH j AS (
    SELECT a.region, coalesce(d.deal_value, 0) AS v
    FROM deals d JOIN accounts a ON d.client_id = a.client_id
    WHERE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won'
      AND d.close_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), g AS (
    SELECT region, sum(v) AS revenue, count(*) AS deals FROM j GROUP BY region
), r AS (
    SELECT region, revenue, deals,
           CASE WHEN region IS NOT NULL
                THEN row_number() OVER (PARTITION BY region IS NULL ORDER BY revenue DESC, region ASC) END AS rk
    FROM g
), o AS (
    SELECT CAST(rk AS INTEGER) AS position, region, revenue FROM r WHERE rk <= 5
    UNION ALL
    SELECT 6, 'Others', sum(revenue) FROM r WHERE rk IS NULL OR rk > 5 HAVING coalesce(sum(deals), 0) > 0
), c AS (
    SELECT o.*, CAST(revenue * 100 AS HUGEINT) AS a, CAST(max(revenue) OVER () * 100 AS HUGEINT) AS b FROM o
)
SELECT position, region, revenue,
       CASE WHEN b = 0 THEN NULL
            ELSE (CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END)
                 * ((200 * abs(a) + abs(b)) // (2 * abs(b))) END AS pct_of_max
FROM c
ORDER BY position
