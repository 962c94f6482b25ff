-- Deals of every program id named 'Scale Sprint'.
SELECT * FROM deals
WHERE program_id IN (SELECT program_id FROM programs WHERE program_name = 'Scale Sprint')
