-- One account per normalized name (NFC, trimmed, white space collapsed, lower case), with its number of deals.
WITH k AS (
    SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(client_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                  AS name_key
    FROM accounts
), n AS (
    SELECT k.name_key, count(*) AS deals FROM deals d JOIN k ON d.client_id = k.client_id GROUP BY k.name_key
)
SELECT min(k.client_id) AS client_id,
       arg_min(client_name, client_id) FILTER (client_name IS NOT NULL) AS client_name,
       arg_min(industry, client_id) FILTER (industry IS NOT NULL) AS industry,
       arg_min(region, client_id) FILTER (region IS NOT NULL) AS region,
       arg_min(state, client_id) FILTER (state IS NOT NULL) AS state,
       arg_min(country, client_id) FILTER (country IS NOT NULL) AS country,
       arg_min(created_at, client_id) FILTER (created_at IS NOT NULL) AS created_at,
       arg_min(is_active, client_id) FILTER (is_active IS NOT NULL) AS is_active,
       count(*) AS merged_accounts, coalesce(any_value(n.deals), 0) AS deals
FROM k LEFT JOIN n ON k.name_key = n.name_key
GROUP BY k.name_key
