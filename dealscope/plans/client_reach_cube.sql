WITH won AS (
    SELECT p.program_name, a.region, year(d.close_date) || '-Q' || quarter(d.close_date) AS quarter, d.client_id, d.deal_value
    FROM deals d JOIN programs p USING (program_id) JOIN accounts a ON a.client_id = d.client_id
    WHERE lower(trim(d.stage, E' \t\n\r')) = 'closed won')
SELECT CASE grouping(program_name, region, quarter)
           WHEN 0 THEN 'program+region+quarter' WHEN 1 THEN 'program+region' WHEN 2 THEN 'program+quarter' WHEN 3 THEN 'program'
           WHEN 4 THEN 'region+quarter' WHEN 5 THEN 'region' WHEN 6 THEN 'quarter' ELSE 'total' END AS level,
       program_name, region, quarter, count(*) AS deals, sum(deal_value) AS revenue, count(DISTINCT client_id) AS clients
FROM won
GROUP BY CUBE (program_name, region, quarter)
HAVING count(*) > 0
