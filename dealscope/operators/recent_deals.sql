-- The twenty latest deals by close date (nulls last, then deal id descending), any stage.
SELECT d.deal_id, a.client_name, p.program_name AS program, a.region, d.deal_value, d.close_date, d.stage
FROM deals d
JOIN accounts a ON d.client_id = a.client_id
JOIN programs p ON d.program_id = p.program_id
ORDER BY d.close_date DESC NULLS LAST, d.deal_id DESC
LIMIT 20
