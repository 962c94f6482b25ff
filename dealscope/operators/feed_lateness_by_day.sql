-- Per UTC arrival day: edits, late edits (over an hour), worst delay and redelivered ids.
WITH u AS (
    SELECT update_id, count(*) AS copies, min(ingested_at) AS ing, min(changed_at) AS chg
    FROM deal_updates GROUP BY update_id
), r AS (
    SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ing) / 86400000000) AS INTEGER) AS day,
           CAST(floor((epoch_us(ing) - epoch_us(chg)) / 1000000) AS BIGINT) AS delay, copies
    FROM u
)
SELECT day, count(*) AS rows_in, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE copies > 1) AS redelivered
FROM r GROUP BY day
