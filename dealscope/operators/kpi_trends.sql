-- The four card metrics for each of the thirteen months ending October 2025.
WITH p AS (
    SELECT CAST(m AS DATE) AS s, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS e
    FROM (SELECT unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2025-10-01', INTERVAL 1 MONTH)) AS m)
), d AS (
    SELECT p.s,
           sum(x.deal_value) FILTER (WHERE x.sk = 'closed won') AS won_sum,
           count(x.sk) FILTER (WHERE x.sk = 'closed won') AS won,
           count(x.deal_value) FILTER (WHERE x.sk = 'closed won') AS valued,
           count(x.sk) FILTER (WHERE x.sk = 'closed lost') AS lost
    FROM p LEFT JOIN (SELECT close_date, deal_value, lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) AS sk
                      FROM deals) x
      ON x.close_date BETWEEN p.s AND p.e
    GROUP BY p.s
), c AS (
    SELECT p.s, count(a.client_id) AS clients FROM p LEFT JOIN accounts a ON a.created_at <= p.e GROUP BY p.s
)
SELECT p.s AS month, coalesce(d.won_sum, 0) AS revenue, c.clients,
       CASE WHEN d.valued > 0 THEN CAST(d.won_sum AS DOUBLE) / d.valued END AS avg_deal,
       CASE WHEN d.won + d.lost = 0 THEN NULL
            ELSE ((2000 * d.won + d.won + d.lost) // (2 * (d.won + d.lost))) / 10.0 END AS win_rate
FROM p JOIN d ON p.s = d.s JOIN c ON p.s = c.s
ORDER BY p.s
