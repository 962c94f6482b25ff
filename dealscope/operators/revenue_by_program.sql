-- All-time won revenue, deal count and exact one-decimal share per program name.
WITH g AS (
    SELECT p.program_name, sum(d.deal_value) AS revenue, count(*) AS deal_count
    FROM deals d JOIN programs p ON d.program_id = p.program_id
    WHERE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won'
    GROUP BY p.program_name
), c AS (
    SELECT g.*, CAST(revenue * 100 AS HUGEINT) AS a, CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS b FROM g
)
SELECT program_name, revenue, deal_count,
       CASE WHEN a IS NULL OR b IS NULL OR b = 0 THEN NULL
            ELSE (CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END)
                 * ((2000 * abs(a) + abs(b)) // (2 * abs(b))) / 10.0 END AS pct_share
FROM c
ORDER BY revenue DESC NULLS LAST, program_name ASC NULLS FIRST
