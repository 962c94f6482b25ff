-- The ten latest deals with client, program, region, status and rep (rep optional).
SELECT d.deal_id, a.client_name AS client, p.program_name AS program, a.region, d.deal_value, d.close_date,
       CASE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g'))
            WHEN 'closed won' THEN 'Won' WHEN 'closed lost' THEN 'Lost' ELSE 'In Progress' END AS status,
       r.full_name AS rep
FROM deals d
JOIN accounts a ON d.client_id = a.client_id
JOIN programs p ON d.program_id = p.program_id
LEFT JOIN sales_reps r ON d.rep_id = r.rep_id
ORDER BY d.close_date DESC NULLS LAST, d.deal_id DESC
LIMIT 10
