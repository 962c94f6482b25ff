-- Accounts per creation month; null creation dates form the first row.
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS new_clients
FROM accounts
GROUP BY 1
ORDER BY 1 ASC NULLS FIRST
