-- The monthly_kpis table from deals and accounts, one row per month of dated activity.
WITH f AS (
    SELECT CAST(date_trunc('month', close_date) AS DATE) AS month,
           sum(deal_value) FILTER (WHERE sk = 'closed won') AS won_sum,
           count(*) FILTER (WHERE sk = 'closed won') AS won,
           count(deal_value) FILTER (WHERE sk = 'closed won') AS valued,
           count(*) FILTER (WHERE sk = 'closed lost') AS lost
    FROM (SELECT close_date, deal_value, lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) AS sk FROM deals
          WHERE close_date IS NOT NULL)
    GROUP BY 1
), n AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS new_clients
    FROM accounts WHERE created_at IS NOT NULL GROUP BY 1
), lc AS (
    SELECT client_id, max(close_date) AS last_close FROM deals
    WHERE client_id IS NOT NULL AND close_date IS NOT NULL GROUP BY client_id
), ch AS (
    SELECT CAST(date_trunc('month', coalesce(lc.last_close, a.created_at)) AS DATE) AS month, count(*) AS churned
    FROM accounts a LEFT JOIN lc ON a.client_id = lc.client_id
    WHERE a.is_active = false AND coalesce(lc.last_close, a.created_at) IS NOT NULL
    GROUP BY 1
), s AS (
    SELECT CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP),
                                       INTERVAL 1 MONTH)) AS DATE) AS month
    FROM (SELECT month FROM f UNION ALL SELECT month FROM n)
), j AS (
    SELECT s.month, f.won_sum, coalesce(f.won, 0) AS won, coalesce(f.valued, 0) AS valued,
           coalesce(f.lost, 0) AS lost, coalesce(n.new_clients, 0) AS new_clients,
           coalesce(ch.churned, 0) AS churned, CAST(f.won_sum * 100 AS HUGEINT) AS cents
    FROM s LEFT JOIN f ON s.month = f.month LEFT JOIN n ON s.month = n.month LEFT JOIN ch ON s.month = ch.month
)
SELECT CAST(year(month) * 100 + month(month) AS BIGINT) AS kpi_id, month AS month_year,
       coalesce(won_sum, 0) AS total_revenue, new_clients, churned, won AS deals_won, lost AS deals_lost,
       CASE WHEN valued = 0 OR cents IS NULL THEN NULL
            ELSE (CASE WHEN cents < 0 THEN -1 ELSE 1 END) * ((2 * abs(cents) + valued) // (2 * valued)) / 100.0
       END AS avg_deal_size
FROM j
