-- Violation counts of the key, not-null, reference and length rules of the four base tables.
SELECT 'accounts' AS table_name, 'pk_null' AS rule, 'client_id' AS column_name,
       count(*) FILTER (WHERE client_id IS NULL) AS violations FROM accounts
UNION ALL SELECT 'accounts', 'pk_duplicate', 'client_id', count(client_id) - count(DISTINCT client_id) FROM accounts
UNION ALL SELECT 'accounts', 'not_null', 'client_name', count(*) FILTER (WHERE client_name IS NULL) FROM accounts
UNION ALL SELECT 'accounts', 'max_length', 'client_name', count(*) FILTER (WHERE length(client_name) > 150) FROM accounts
UNION ALL SELECT 'accounts', 'max_length', 'industry', count(*) FILTER (WHERE length(industry) > 80) FROM accounts
UNION ALL SELECT 'accounts', 'max_length', 'region', count(*) FILTER (WHERE length(region) > 50) FROM accounts
UNION ALL SELECT 'accounts', 'max_length', 'state', count(*) FILTER (WHERE length(state) > 50) FROM accounts
UNION ALL SELECT 'accounts', 'max_length', 'country', count(*) FILTER (WHERE length(country) > 50) FROM accounts
UNION ALL SELECT 'programs', 'pk_null', 'program_id', count(*) FILTER (WHERE program_id IS NULL) FROM programs
UNION ALL SELECT 'programs', 'pk_duplicate', 'program_id', count(program_id) - count(DISTINCT program_id) FROM programs
UNION ALL SELECT 'programs', 'not_null', 'program_name', count(*) FILTER (WHERE program_name IS NULL) FROM programs
UNION ALL SELECT 'programs', 'max_length', 'program_name', count(*) FILTER (WHERE length(program_name) > 100) FROM programs
UNION ALL SELECT 'programs', 'max_length', 'category', count(*) FILTER (WHERE length(category) > 50) FROM programs
UNION ALL SELECT 'sales_reps', 'pk_null', 'rep_id', count(*) FILTER (WHERE rep_id IS NULL) FROM sales_reps
UNION ALL SELECT 'sales_reps', 'pk_duplicate', 'rep_id', count(rep_id) - count(DISTINCT rep_id) FROM sales_reps
UNION ALL SELECT 'sales_reps', 'max_length', 'full_name', count(*) FILTER (WHERE length(full_name) > 100) FROM sales_reps
UNION ALL SELECT 'sales_reps', 'max_length', 'email', count(*) FILTER (WHERE length(email) > 150) FROM sales_reps
UNION ALL SELECT 'sales_reps', 'max_length', 'region', count(*) FILTER (WHERE length(region) > 50) FROM sales_reps
UNION ALL SELECT 'deals', 'pk_null', 'deal_id', count(*) FILTER (WHERE deal_id IS NULL) FROM deals
UNION ALL SELECT 'deals', 'pk_duplicate', 'deal_id', count(deal_id) - count(DISTINCT deal_id) FROM deals
UNION ALL SELECT 'deals', 'max_length', 'stage', count(*) FILTER (WHERE length(stage) > 30) FROM deals
UNION ALL SELECT 'deals', 'fk_orphan', 'client_id', count(*) FROM deals d
          WHERE d.client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.client_id = d.client_id)
UNION ALL SELECT 'deals', 'fk_orphan', 'program_id', count(*) FROM deals d
          WHERE d.program_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM programs p WHERE p.program_id = d.program_id)
UNION ALL SELECT 'deals', 'fk_orphan', 'rep_id', count(*) FROM deals d
          WHERE d.rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_reps r WHERE r.rep_id = d.rep_id)
