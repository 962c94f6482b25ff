-- Row counts of the four base tables.
SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL SELECT 'programs', count(*) FROM programs
UNION ALL SELECT 'sales_reps', count(*) FROM sales_reps
UNION ALL SELECT 'deals', count(*) FROM deals
