-- New and churned accounts per month; churn dated by the latest deal close date, else creation.
WITH lc AS (
    SELECT client_id, max(close_date) AS last_close FROM deals
    WHERE client_id IS NOT NULL AND close_date IS NOT NULL GROUP BY client_id
), ev AS (
    SELECT created_at AS d, 1 AS n, 0 AS c FROM accounts WHERE created_at IS NOT NULL
    UNION ALL
    SELECT coalesce(lc.last_close, a.created_at), 0, 1
    FROM accounts a LEFT JOIN lc ON a.client_id = lc.client_id
    WHERE a.is_active = false AND coalesce(lc.last_close, a.created_at) IS NOT NULL
)
SELECT strftime(d, '%Y-%m') AS month, sum(n) AS new_clients, sum(c) AS churned
FROM ev GROUP BY 1 ORDER BY 1
