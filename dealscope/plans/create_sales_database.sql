-- Rows of each table and view of the database.
WITH won AS (
    SELECT * FROM deals WHERE lower(trim(stage, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'closed won'
), activity AS (
    SELECT close_date AS d FROM deals UNION ALL SELECT created_at FROM accounts
)
SELECT 'accounts' AS object_name, 'table' AS object_type, count(*) AS row_count FROM accounts
UNION ALL SELECT 'programs', 'table', count(*) FROM programs
UNION ALL SELECT 'sales_reps', 'table', count(*) FROM sales_reps
UNION ALL SELECT 'deals', 'table', count(*) FROM deals
UNION ALL SELECT 'monthly_kpis', 'table', coalesce(date_diff('month', min(d), max(d)) + 1, 0) FROM activity
UNION ALL SELECT 'vw_kpi_summary', 'view', count(*) FROM (SELECT DISTINCT year(close_date), quarter(close_date) FROM won)
