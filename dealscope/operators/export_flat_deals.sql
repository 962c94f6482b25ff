-- Deals with account, program and rep names in place of keys (inner joins).
SELECT d.deal_id, a.client_name, a.industry, a.region, a.state, p.program_name AS program, d.deal_value,
       d.stage, d.close_date, r.full_name AS rep
FROM deals d
JOIN accounts a ON d.client_id = a.client_id
JOIN programs p ON d.program_id = p.program_id
JOIN sales_reps r ON d.rep_id = r.rep_id
