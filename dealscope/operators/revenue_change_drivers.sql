WITH won AS (
    SELECT d.*, p.program_name, a.region, a.industry, close_date >= DATE '2025-07-01' AS now, coalesce(deal_value, 0) AS v
    FROM deals d LEFT JOIN programs p USING (program_id) LEFT JOIN accounts a ON a.client_id = d.client_id
    WHERE lower(trim(stage, E' \t\n\r')) = 'closed won' AND close_date BETWEEN DATE '2025-04-01' AND DATE '2025-09-30'),
split AS (
    SELECT 'program' AS dimension, program_name AS value, now, v FROM won
    UNION ALL SELECT 'region', region, now, v FROM won
    UNION ALL SELECT 'industry', industry, now, v FROM won
    UNION ALL SELECT 'rep', CAST(rep_id AS VARCHAR), now, v FROM won),
sums AS (
    SELECT dimension, value, count(*) FILTER (NOT now) AS deals_before, count(*) FILTER (now) AS deals_after,
           coalesce(sum(v) FILTER (NOT now), 0) AS revenue_before, coalesce(sum(v) FILTER (now), 0) AS revenue_after
    FROM split GROUP BY dimension, value),
exact AS (SELECT *, CAST((deals_after - deals_before) * CAST(revenue_before * 100 AS HUGEINT) AS HUGEINT) AS n FROM sums),
changes AS (
    SELECT *, revenue_after - revenue_before AS change,
           CASE WHEN deals_before = 0 THEN revenue_after - revenue_before
                ELSE CAST(sign(n) * ((2 * abs(n) + deals_before) // (2 * deals_before)) AS DECIMAL(30, 2)) / 100 END AS from_count
    FROM exact)
SELECT dimension, value, deals_before, deals_after, revenue_before, revenue_after, change, from_count, change - from_count AS from_size
FROM changes
