-- Distinct export rows failing validation, with the first failed check as reason.
WITH r AS (SELECT DISTINCT ON (source_file, line_no) * FROM flat_deals ORDER BY source_file, line_no),
k AS (SELECT DISTINCT lower(regexp_replace(program_name, '^\s+|\s+$', '', 'g')) AS pkey FROM programs),
c AS (
    SELECT r.*,
           regexp_replace(regexp_replace(r.deal_value, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS v,
           regexp_replace(r.close_date, '^\s+|\s+$', '', 'g') AS cd,
           k.pkey IS NOT NULL AS known
    FROM r LEFT JOIN k ON lower(regexp_replace(r.program, '^\s+|\s+$', '', 'g')) = k.pkey
), f AS (
    SELECT c.*,
           CASE WHEN v IS NULL OR NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]{1,2})?') THEN 'bad_value'
                WHEN cd <> '' AND NOT (
                         (regexp_full_match(cd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(cd, '%Y-%m-%d') IS NOT NULL)
                      OR (regexp_full_match(cd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(cd, '%m/%d/%Y') IS NOT NULL))
                     THEN 'bad_date'
                WHEN NOT known THEN 'unknown_program' END AS reason
    FROM c
)
SELECT source_file, line_no, deal_id, reason, deal_value, close_date, program FROM f WHERE reason IS NOT NULL
