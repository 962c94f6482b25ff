-- Every state of every deal, numbered, with the time from which and until which it held.
WITH s AS (
    SELECT deal_id, client_id, program_id, rep_id, deal_value, stage, close_date, created_at,
           NULL::TIMESTAMPTZ AS changed_at, NULL::BIGINT AS update_id, 'upsert' AS op
    FROM deals
    UNION ALL
    SELECT DISTINCT deal_id, client_id, program_id, rep_id, deal_value, stage, close_date, created_at,
                    changed_at, update_id, op
    FROM deal_updates
), t AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY deal_id ORDER BY changed_at NULLS FIRST, update_id NULLS FIRST) AS valid_to
    FROM s
)
SELECT deal_id, row_number() OVER (PARTITION BY deal_id ORDER BY changed_at NULLS FIRST, update_id NULLS FIRST) AS version,
       client_id, program_id, rep_id, deal_value, stage, close_date, created_at, changed_at AS valid_from, valid_to
FROM t
WHERE op <> 'delete'
