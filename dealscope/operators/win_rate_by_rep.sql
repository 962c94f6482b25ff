-- Won, lost and total deals, exact win rate and won revenue per rep id.
WITH k AS (
    SELECT r.rep_id, r.full_name AS rep, d.deal_value,
           lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) AS sk
    FROM deals d JOIN sales_reps r ON d.rep_id = r.rep_id
), g AS (
    SELECT rep_id, rep,
           count(*) FILTER (WHERE sk = 'closed won') AS won,
           count(*) FILTER (WHERE sk = 'closed lost') AS lost,
           count(*) AS total,
           sum(CASE WHEN sk = 'closed won' THEN coalesce(deal_value, 0) ELSE 0 END) AS total_revenue
    FROM k GROUP BY rep_id, rep
)
SELECT rep_id, rep, won, lost, total,
       CASE WHEN won + lost = 0 THEN NULL ELSE ((2000 * won + won + lost) // (2 * (won + lost))) / 10.0 END
           AS win_rate_pct,
       total_revenue
FROM g
ORDER BY win_rate_pct DESC NULLS LAST, rep_id ASC
