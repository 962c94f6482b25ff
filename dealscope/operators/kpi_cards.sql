-- Dashboard cards for 2025 Q1, Q2, Q3 and H1: won revenue, clients, mean won deal, win rate.
WITH p(period, s, e, ord) AS (
    VALUES ('2025-Q1', DATE '2025-01-01', DATE '2025-03-31', 0),
           ('2025-Q2', DATE '2025-04-01', DATE '2025-06-30', 1),
           ('2025-Q3', DATE '2025-07-01', DATE '2025-09-30', 2),
           ('2025-H1', DATE '2025-01-01', DATE '2025-06-30', 3)
), d AS (
    SELECT p.period,
           sum(x.deal_value) FILTER (WHERE x.sk = 'closed won') AS won_sum,
           count(x.sk) FILTER (WHERE x.sk = 'closed won') AS won,
           count(x.deal_value) FILTER (WHERE x.sk = 'closed won') AS valued,
           count(x.sk) FILTER (WHERE x.sk = 'closed lost') AS lost
    FROM p LEFT JOIN (SELECT close_date, deal_value, lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) AS sk
                      FROM deals) x
      ON x.close_date BETWEEN p.s AND p.e
    GROUP BY p.period
), c AS (
    SELECT p.period, count(a.client_id) AS clients
    FROM p LEFT JOIN accounts a ON a.created_at <= p.e
    GROUP BY p.period
)
SELECT p.period, coalesce(d.won_sum, 0) AS revenue, c.clients,
       CASE WHEN d.valued > 0 THEN CAST(d.won_sum AS DOUBLE) / d.valued END AS avg_deal,
       CASE WHEN d.won + d.lost = 0 THEN NULL
            ELSE ((2000 * d.won + d.won + d.lost) // (2 * (d.won + d.lost))) / 10.0 END AS win_rate
FROM p JOIN d ON p.period = d.period JOIN c ON p.period = c.period
ORDER BY p.ord
