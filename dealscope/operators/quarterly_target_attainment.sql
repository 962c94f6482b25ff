-- Won revenue against summed monthly targets per calendar quarter that has a target.
WITH t AS (
    SELECT year(month) AS yr, quarter(month) AS qtr, sum(target) AS target, count(*) AS target_months
    FROM targets GROUP BY 1, 2
), r AS (
    SELECT year(close_date) AS yr, quarter(close_date) AS qtr, sum(deal_value) AS rev
    FROM deals
    WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won' AND close_date IS NOT NULL
    GROUP BY 1, 2
), j AS (
    SELECT t.yr, t.qtr, t.target, t.target_months, coalesce(r.rev, 0) AS revenue
    FROM t LEFT JOIN r ON t.yr = r.yr AND t.qtr = r.qtr
), c AS (
    SELECT j.*, CAST(revenue * 100 AS HUGEINT) AS a, CAST(target * 100 AS HUGEINT) AS b FROM j
)
SELECT CAST(yr AS INTEGER) AS yr, CAST(qtr AS INTEGER) AS qtr, target, target_months, revenue,
       CASE WHEN b = 0 THEN NULL
            ELSE (CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END)
                 * ((2000 * abs(a) + abs(b)) // (2 * abs(b))) / 10.0 END AS attainment_pct
FROM c
