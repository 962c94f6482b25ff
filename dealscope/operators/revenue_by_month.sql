-- Won revenue and won deal count per close month of 2025 (the year of the default as_of).
SELECT strftime(close_date, '%Y-%m') AS month,
       sum(deal_value)               AS total_revenue,
       count(*)                      AS deals_closed
FROM deals
WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won'
  AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1
ORDER BY 1
