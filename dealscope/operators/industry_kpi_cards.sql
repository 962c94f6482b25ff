-- Card metrics for 2025 Q3 per client industry (every industry value of accounts, null included).
WITH d AS (
    SELECT client_id,
           sum(deal_value) FILTER (WHERE sk = 'closed won') AS won_sum,
           count(*) FILTER (WHERE sk = 'closed won') AS won,
           count(deal_value) FILTER (WHERE sk = 'closed won') AS valued,
           count(*) FILTER (WHERE sk = 'closed lost') AS lost
    FROM (SELECT client_id, deal_value, lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) AS sk FROM deals
          WHERE close_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30' AND client_id IS NOT NULL)
    GROUP BY client_id
), g AS (
    SELECT a.industry, count(*) AS accounts, sum(d.won_sum) AS won_sum, coalesce(sum(d.won), 0) AS won,
           coalesce(sum(d.valued), 0) AS valued, coalesce(sum(d.lost), 0) AS lost
    FROM accounts a LEFT JOIN d ON a.client_id = d.client_id
    GROUP BY a.industry
)
SELECT industry, accounts, coalesce(won_sum, 0) AS revenue, won AS deals_won,
       CASE WHEN valued > 0 THEN CAST(won_sum AS DOUBLE) / valued END AS avg_deal,
       CASE WHEN won + lost = 0 THEN NULL ELSE ((2000 * won + won + lost) // (2 * (won + lost))) / 10.0 END
           AS win_rate
FROM g
