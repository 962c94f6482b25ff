-- Share of 2025 won revenue per program name, as exact whole percents.
WITH g AS (
    SELECT p.program_name, sum(d.deal_value) AS revenue
    FROM deals d JOIN programs p ON d.program_id = p.program_id
    WHERE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won'
      AND d.close_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY p.program_name
), c AS (
    SELECT g.*, CAST(revenue * 100 AS HUGEINT) AS a, CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS b FROM g
)
SELECT program_name, revenue,
       CASE WHEN a IS NULL OR b IS NULL OR b = 0 THEN NULL
            ELSE (CASE WHEN (a < 0) <> (b < 0) THEN -1 ELSE 1 END)
                 * ((200 * abs(a) + abs(b)) // (2 * abs(b))) END AS pct_share
FROM c
