-- Per client id in deals: won, lost and open deals, won revenue, first and last win.
WITH k AS (
    SELECT client_id, deal_value, close_date, lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) AS sk
    FROM deals WHERE client_id IS NOT NULL
)
SELECT client_id,
       count(*) FILTER (WHERE sk = 'closed won') AS won_deals,
       count(*) FILTER (WHERE sk = 'closed lost') AS lost_deals,
       count(*) FILTER (WHERE sk IS NULL OR sk NOT IN ('closed won', 'closed lost')) AS open_deals,
       coalesce(sum(deal_value) FILTER (WHERE sk = 'closed won'), 0) AS won_revenue,
       min(close_date) FILTER (WHERE sk = 'closed won') AS first_won_date,
       max(close_date) FILTER (WHERE sk = 'closed won') AS last_won_date
FROM k GROUP BY client_id
