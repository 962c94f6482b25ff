-- Won deals, revenue, mean deal and exact distinct clients per close quarter.
SELECT CAST(year(close_date) AS INTEGER) AS yr, CAST(quarter(close_date) AS INTEGER) AS qtr,
       count(*) AS deals_won, sum(deal_value) AS total_revenue, avg(deal_value) AS avg_deal_size,
       count(DISTINCT client_id) AS unique_clients
FROM deals
WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won'
GROUP BY 1, 2
