-- Dashboard cards of 2025 Q3 against 2025 Q2: exact percent change, win rate in points.
WITH p(label, s, e) AS (
    VALUES ('cur', DATE '2025-07-01', DATE '2025-09-30'), ('pri', DATE '2025-04-01', DATE '2025-06-30')
), d AS (
    SELECT p.label,
           coalesce(sum(x.deal_value) FILTER (WHERE x.sk = 'closed won'), 0) AS rev,
           count(x.sk) FILTER (WHERE x.sk = 'closed won') AS won,
           count(x.deal_value) FILTER (WHERE x.sk = 'closed won') AS valued,
           count(x.sk) FILTER (WHERE x.sk = 'closed lost') AS lost
    FROM p LEFT JOIN (SELECT close_date, deal_value, lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) AS sk
                      FROM deals) x ON x.close_date BETWEEN p.s AND p.e
    GROUP BY p.label
), c AS (
    SELECT p.label, count(a.client_id) AS clients FROM p LEFT JOIN accounts a ON a.created_at <= p.e GROUP BY p.label
), k AS (
    SELECT d.*, c.clients, CAST(d.rev * 100 AS HUGEINT) AS cents,
           CASE WHEN won + lost = 0 THEN NULL
                ELSE ((2000 * won + won + lost) // (2 * (won + lost))) / 10.0 END AS wr
    FROM d JOIN c ON d.label = c.label
), w AS (
    SELECT max(CASE WHEN label = 'cur' THEN rev END) AS r1, max(CASE WHEN label = 'pri' THEN rev END) AS r0,
           max(CASE WHEN label = 'cur' THEN cents END) AS s1, max(CASE WHEN label = 'pri' THEN cents END) AS s0,
           max(CASE WHEN label = 'cur' THEN valued END) AS v1, max(CASE WHEN label = 'pri' THEN valued END) AS v0,
           max(CASE WHEN label = 'cur' THEN clients END) AS c1, max(CASE WHEN label = 'pri' THEN clients END) AS c0,
           max(CASE WHEN label = 'cur' THEN wr END) AS w1, max(CASE WHEN label = 'pri' THEN wr END) AS w0
    FROM k
), m AS (
    SELECT 1 AS ord, 'revenue' AS metric, CAST(r1 AS DOUBLE) AS current_value, CAST(r0 AS DOUBLE) AS prior_value,
           CAST(s1 - s0 AS HUGEINT) AS a, CAST(s0 AS HUGEINT) AS b, NULL::DOUBLE AS pts FROM w
    UNION ALL SELECT 2, 'clients', c1, c0, c1 - c0, c0, NULL FROM w
    UNION ALL SELECT 3, 'avg_deal', CASE WHEN v1 > 0 THEN s1 / 100.0 / v1 END, CASE WHEN v0 > 0 THEN s0 / 100.0 / v0 END,
              CASE WHEN v1 > 0 AND v0 > 0 THEN s1 * v0 - s0 * v1 END, CASE WHEN v1 > 0 AND v0 > 0 THEN s0 * v1 END, NULL FROM w
    UNION ALL SELECT 4, 'win_rate', w1, w0, NULL, NULL, w1 - w0 FROM w
), r AS (
    SELECT ord, metric, current_value, prior_value,
           CASE WHEN metric = 'win_rate' THEN round(pts, 1)
                WHEN a IS NULL OR b IS NULL OR b = 0 THEN NULL
                ELSE (CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END)
                     * ((2000 * abs(a) + abs(b)) // (2 * abs(b))) / 10.0 END AS delta
    FROM m
)
SELECT metric, current_value, prior_value, delta,
       CASE WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS direction
FROM r ORDER BY ord
