-- Clients who hold won deals of two program names, for every ordered pair of names.
WITH held AS (
    SELECT DISTINCT d.client_id, p.program_name
    FROM deals d JOIN programs p USING (program_id)
    WHERE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won' AND d.client_id IS NOT NULL
), n AS (
    SELECT program_name, count(*) AS clients FROM held GROUP BY 1
), both_held AS (
    SELECT a.program_name, b.program_name AS other_program, count(*) AS both_clients
    FROM held a JOIN held b ON a.client_id = b.client_id AND a.program_name <> b.program_name
    GROUP BY 1, 2
)
SELECT x.program_name, x.other_program, n.clients, x.both_clients,
       ((2000 * x.both_clients + n.clients) // (2 * n.clients)) / 10.0 AS share_pct,
       CAST(x.both_clients AS DOUBLE) * (SELECT count(DISTINCT client_id) FROM held) / (CAST(n.clients AS DOUBLE) * o.clients) AS lift
FROM both_held x JOIN n ON n.program_name = x.program_name JOIN n o ON o.program_name = x.other_program
