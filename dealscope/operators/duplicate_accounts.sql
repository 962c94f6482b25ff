-- Accounts sharing a normalized name (NFC, trimmed, white space collapsed, lower case).
WITH k AS (
    SELECT client_id,
           lower(regexp_replace(regexp_replace(nfc_normalize(client_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
               AS name_key
    FROM accounts
), g AS (
    SELECT name_key, count(*) AS group_size, min(client_id) AS keeper_id FROM k GROUP BY name_key HAVING count(*) >= 2
)
SELECT k.client_id, k.name_key, g.group_size, g.keeper_id FROM k JOIN g ON k.name_key = g.name_key
