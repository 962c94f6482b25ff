-- The twenty clients with the most won revenue, computed exactly.
SELECT client_id, sum(deal_value) AS est_revenue
FROM deals
WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won'
  AND client_id IS NOT NULL AND deal_value IS NOT NULL
GROUP BY client_id
ORDER BY est_revenue DESC, client_id ASC
LIMIT 20
