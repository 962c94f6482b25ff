-- The eight account (region, state) pairs with the most all-time won revenue.
SELECT c.region, c.state, sum(d.deal_value) AS revenue, count(*) AS deals
FROM deals d JOIN accounts c ON d.client_id = c.client_id
WHERE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won'
GROUP BY c.region, c.state
ORDER BY revenue DESC NULLS LAST, region ASC NULLS FIRST, state ASC NULLS FIRST
LIMIT 8
