-- Won revenue and distinct active clients by creation-month cohort and months elapsed.
SELECT CAST(date_trunc('month', a.created_at) AS DATE) AS cohort_month,
       CAST((year(d.close_date) - year(a.created_at)) * 12 + month(d.close_date) - month(a.created_at)
            AS INTEGER) AS months_since,
       count(DISTINCT d.client_id) AS active_clients,
       sum(d.deal_value) AS revenue
FROM deals d JOIN accounts a ON d.client_id = a.client_id
WHERE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won'
  AND d.close_date IS NOT NULL AND a.created_at IS NOT NULL
GROUP BY 1, 2
