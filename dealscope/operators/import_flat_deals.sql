-- Valid export rows as typed deals, one per deal id (latest file and line win), with keys.
WITH r AS (SELECT DISTINCT * FROM flat_deals),
k AS (SELECT DISTINCT lower(regexp_replace(program_name, '^\s+|\s+$', '', 'g')) AS pkey FROM programs),
c AS (
    SELECT r.*,
           regexp_replace(regexp_replace(r.deal_value, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS v,
           regexp_replace(r.close_date, '^\s+|\s+$', '', 'g') AS cd,
           k.pkey IS NOT NULL AS known
    FROM r LEFT JOIN k ON lower(regexp_replace(r.program, '^\s+|\s+$', '', 'g')) = k.pkey
), ok AS (
    SELECT * FROM c
    WHERE v IS NOT NULL AND regexp_full_match(v, '-?[0-9]+(\.[0-9]{1,2})?')
      AND (cd IS NULL OR cd = ''
           OR (regexp_full_match(cd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(cd, '%Y-%m-%d') IS NOT NULL)
           OR (regexp_full_match(cd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(cd, '%m/%d/%Y') IS NOT NULL))
      AND known
), latest AS (
    SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY source_file DESC, line_no DESC) = 1
), f AS (
    SELECT regexp_replace(regexp_replace(client_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name,
           industry, state, source_file, line_no
    FROM flat_deals WHERE client_name IS NOT NULL
), known_names AS (
    SELECT DISTINCT regexp_replace(regexp_replace(client_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name
    FROM accounts
), firsts AS (
    SELECT * FROM f
    WHERE name <> '' AND NOT EXISTS (SELECT 1 FROM known_names WHERE known_names.name = f.name)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY source_file, line_no) = 1
), mx AS (SELECT coalesce(max(client_id), 0) AS m FROM accounts),
acc AS (
    SELECT client_id, client_name FROM accounts
    UNION ALL
    SELECT mx.m + row_number() OVER (ORDER BY name), name FROM firsts, mx
), cid AS (
    SELECT regexp_replace(regexp_replace(client_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS ckey,
           min(client_id) AS client_id
    FROM acc GROUP BY 1
), pid AS (
    SELECT lower(regexp_replace(program_name, '^\s+|\s+$', '', 'g')) AS pkey, min(program_id) AS program_id
    FROM programs GROUP BY 1
), rid AS (
    SELECT full_name, min(rep_id) AS rep_id FROM sales_reps WHERE full_name IS NOT NULL GROUP BY 1
)
SELECT l.deal_id, cid.client_id, pid.program_id, rid.rep_id,
       CAST(l.v AS DECIMAL(12, 2)) AS deal_value,
       CASE WHEN regexp_replace(l.stage, '^\s+|\s+$', '', 'g') = '' THEN NULL
            ELSE CASE lower(regexp_replace(l.stage, '^\s+|\s+$', '', 'g'))
                 WHEN 'lead' THEN 'Lead' WHEN 'qualified' THEN 'Qualified' WHEN 'proposal' THEN 'Proposal'
                 WHEN 'negotiation' THEN 'Negotiation' WHEN 'closed won' THEN 'Closed Won'
                 WHEN 'closed lost' THEN 'Closed Lost' WHEN 'in progress' THEN 'In Progress'
                 ELSE regexp_replace(l.stage, '^\s+|\s+$', '', 'g') END END AS stage,
       CAST(CASE WHEN l.cd IS NULL OR l.cd = '' THEN NULL
                 ELSE coalesce(try_strptime(l.cd, '%Y-%m-%d'), try_strptime(l.cd, '%m/%d/%Y')) END AS DATE)
           AS close_date,
       CAST(NULL AS DATE) AS created_at, CAST(NULL AS VARCHAR) AS notes
FROM latest l
LEFT JOIN cid ON regexp_replace(regexp_replace(l.client_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') = cid.ckey
LEFT JOIN pid ON lower(regexp_replace(l.program, '^\s+|\s+$', '', 'g')) = pid.pkey
LEFT JOIN rid ON regexp_replace(l.rep, '^\s+|\s+$', '', 'g') = rid.full_name
