-- All-time won revenue, deals and exact whole-number mean deal per program name.
WITH g AS (
    SELECT p.program_name, sum(d.deal_value) AS revenue, count(*) AS deals, count(d.deal_value) AS n,
           CAST(sum(d.deal_value) * 100 AS HUGEINT) AS s
    FROM deals d JOIN programs p ON d.program_id = p.program_id
    WHERE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won'
    GROUP BY p.program_name
)
SELECT program_name, revenue, deals,
       CASE WHEN n = 0 THEN NULL
            ELSE (CASE WHEN s < 0 THEN -1 ELSE 1 END) * ((2 * abs(s) + 100 * n) // (200 * n)) END AS avg_deal
FROM g
ORDER BY revenue DESC NULLS LAST, program_name ASC NULLS FIRST
