-- Existing accounts plus one new account per unseen cleaned export client name.
WITH f AS (
    SELECT regexp_replace(regexp_replace(client_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name,
           industry, state, source_file, line_no
    FROM flat_deals WHERE client_name IS NOT NULL
), known AS (
    SELECT DISTINCT regexp_replace(regexp_replace(client_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name
    FROM accounts
), firsts AS (
    SELECT * FROM f
    WHERE name <> '' AND NOT EXISTS (SELECT 1 FROM known WHERE known.name = f.name)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY source_file, line_no) = 1
), mx AS (SELECT coalesce(max(client_id), 0) AS m FROM accounts)
SELECT * FROM accounts
UNION ALL
SELECT mx.m + row_number() OVER (ORDER BY name), name, nullif(industry, ''),
       CAST(NULL AS VARCHAR), nullif(state, ''), 'USA', CAST(NULL AS DATE), true
FROM firsts, mx
