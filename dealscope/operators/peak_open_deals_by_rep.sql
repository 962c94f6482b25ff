WITH spans AS (
    SELECT rep_id, created_at AS first_day,
           CASE WHEN closed THEN least(close_date - 1, DATE '2025-10-31') ELSE DATE '2025-10-31' END AS last_day
    FROM (SELECT *, coalesce(lower(trim(stage, E' \t\n\r')) IN ('closed won', 'closed lost'), false) AS closed FROM deals)
    WHERE rep_id IS NOT NULL AND created_at IS NOT NULL AND (NOT closed OR close_date IS NOT NULL)),
days AS (
    SELECT rep_id, day, count(*) AS n
    FROM (SELECT rep_id, CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
          FROM spans WHERE first_day <= last_day)
    GROUP BY rep_id, day),
peaks AS (SELECT *, max(n) OVER (PARTITION BY rep_id) AS peak FROM days)
SELECT rep_id, max(peak) AS peak_open, min(day) FILTER (n = peak) AS first_peak_day, count(*) FILTER (n = peak) AS peak_days,
       coalesce(max(n) FILTER (day = DATE '2025-10-31'), 0) AS open_now
FROM peaks
GROUP BY rep_id
