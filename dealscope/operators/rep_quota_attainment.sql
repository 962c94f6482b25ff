-- Won revenue per rep and calendar quarter against the rep's summed monthly quotas.
WITH q AS (
    SELECT rep_id, month, max(quota) AS quota FROM rep_quotas WHERE month IS NOT NULL GROUP BY 1, 2
), due AS (
    SELECT rep_id, year(month) AS yr, quarter(month) AS qtr, sum(quota) AS quota, count(quota) AS quota_months
    FROM q GROUP BY 1, 2, 3
), won AS (
    SELECT rep_id, year(close_date) AS yr, quarter(close_date) AS qtr, sum(deal_value) AS revenue
    FROM deals WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won' GROUP BY 1, 2, 3
), j AS (
    SELECT d.rep_id, s.full_name AS rep, d.yr, d.qtr, d.quota, d.quota_months, coalesce(w.revenue, 0) AS revenue,
           CAST(coalesce(w.revenue, 0) * 100 AS HUGEINT) AS a, CAST(d.quota * 100 AS HUGEINT) AS b
    FROM due d JOIN sales_reps s ON s.rep_id = d.rep_id
    LEFT JOIN won w ON w.rep_id = d.rep_id AND w.yr = d.yr AND w.qtr = d.qtr
)
SELECT rep_id, rep, yr, qtr, quota, quota_months, revenue,
       CASE WHEN b <> 0 THEN (CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END)
                             * ((2000 * abs(a) + abs(b)) // (2 * abs(b))) / 10.0 END AS attainment_pct
FROM j
