-- Edits per UTC hour of changed_at, operation and normalized resulting stage.
SELECT make_timestamptz(CAST(floor(epoch_us(changed_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
       op,
       CASE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g'))
            WHEN 'lead' THEN 'Lead' WHEN 'qualified' THEN 'Qualified' WHEN 'proposal' THEN 'Proposal'
            WHEN 'negotiation' THEN 'Negotiation' WHEN 'closed won' THEN 'Closed Won'
            WHEN 'closed lost' THEN 'Closed Lost' WHEN 'in progress' THEN 'In Progress'
            ELSE regexp_replace(stage, '^\s+|\s+$', '', 'g') END AS stage,
       count(*) AS edits
FROM (SELECT DISTINCT * FROM deal_updates)
GROUP BY 1, 2, 3
