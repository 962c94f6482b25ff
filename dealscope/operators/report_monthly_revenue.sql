-- Won revenue and deals per close month of 2025, labelled 'Jan 2025', in calendar order.
WITH m AS (
    SELECT CAST(date_trunc('month', close_date) AS DATE) AS m0, sum(deal_value) AS revenue, count(*) AS deals
    FROM deals
    WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won'
      AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY 1
)
SELECT strftime(m0, '%b %Y') AS month, revenue, deals FROM m ORDER BY m0
