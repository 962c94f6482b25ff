-- Days from creation to close of won deals per program: count, mean, lower median, negatives.
WITH w AS (
    SELECT program_id, datediff('day', created_at, close_date) AS cyc
    FROM deals
    WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won'
      AND program_id IS NOT NULL AND created_at IS NOT NULL AND close_date IS NOT NULL
), p AS (
    SELECT program_id, cyc,
           row_number() OVER (PARTITION BY program_id ORDER BY cyc) AS rn,
           count(*) OVER (PARTITION BY program_id) AS n
    FROM w WHERE cyc >= 0
), s AS (
    SELECT program_id, count(*) AS n, avg(cyc) AS avg_days,
           CAST(min(cyc) FILTER (WHERE 2 * rn >= n) AS INTEGER) AS median_days
    FROM p GROUP BY program_id
), g AS (
    SELECT program_id, count(*) FILTER (WHERE cyc < 0) AS neg FROM w GROUP BY program_id
)
SELECT g.program_id, coalesce(s.n, 0) AS won_deals, s.avg_days, s.median_days, g.neg AS negative_cycles
FROM g LEFT JOIN s ON g.program_id = s.program_id
