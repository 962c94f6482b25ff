-- Every deal as it stood at 2025-12-01 00:00 UTC: the snapshot plus earlier edits only.
WITH u AS (SELECT DISTINCT * FROM deal_updates WHERE changed_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00'),
l AS (
    SELECT * FROM u
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT coalesce(l.deal_id, d.deal_id) AS deal_id,
       CASE WHEN l.deal_id IS NULL THEN d.client_id ELSE l.client_id END AS client_id,
       CASE WHEN l.deal_id IS NULL THEN d.program_id ELSE l.program_id END AS program_id,
       CASE WHEN l.deal_id IS NULL THEN d.rep_id ELSE l.rep_id END AS rep_id,
       CASE WHEN l.deal_id IS NULL THEN d.deal_value ELSE l.deal_value END AS deal_value,
       CASE WHEN l.deal_id IS NULL THEN d.stage ELSE l.stage END AS stage,
       CASE WHEN l.deal_id IS NULL THEN d.close_date ELSE l.close_date END AS close_date,
       CASE WHEN l.deal_id IS NULL THEN d.created_at ELSE l.created_at END AS created_at,
       d.notes
FROM deals d FULL OUTER JOIN l ON d.deal_id = l.deal_id
WHERE l.deal_id IS NULL OR lower(trim(l.op)) <> 'delete'
