-- Won, lost and total deals, exact win rate and won revenue per program name.
WITH k AS (
    SELECT p.program_name, d.deal_value, lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) AS sk
    FROM deals d JOIN programs p ON d.program_id = p.program_id
), g AS (
    SELECT program_name,
           count(*) FILTER (WHERE sk = 'closed won') AS won,
           count(*) FILTER (WHERE sk = 'closed lost') AS lost,
           count(*) AS total,
           sum(CASE WHEN sk = 'closed won' THEN coalesce(deal_value, 0) ELSE 0 END) AS won_revenue
    FROM k GROUP BY program_name
)
SELECT program_name, won, lost, total,
       CASE WHEN won + lost = 0 THEN NULL ELSE ((2000 * won + won + lost) // (2 * (won + lost))) / 10.0 END
           AS win_rate_pct,
       won_revenue
FROM g
ORDER BY win_rate_pct DESC NULLS LAST, program_name ASC NULLS FIRST
