-- Won upserts per UTC day of changed_at: count and value.
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(changed_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS won_edits, sum(deal_value) AS won_value
FROM (SELECT DISTINCT * FROM deal_updates)
WHERE lower(trim(op)) = 'upsert'
  AND lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won'
GROUP BY 1
