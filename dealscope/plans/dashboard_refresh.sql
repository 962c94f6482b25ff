-- Row counts of the nine dashboard datasets for 2025 Q3 with all deals.
WITH won_q3 AS (
    SELECT d.client_id, d.program_id, d.deal_value
    FROM deals d
    WHERE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won'
      AND d.close_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30'
), regions AS (
    SELECT a.region, count(*) AS deals FROM won_q3 w JOIN accounts a ON w.client_id = a.client_id GROUP BY a.region
), top AS (
    SELECT least(count(*) FILTER (WHERE region IS NOT NULL), 5) AS shown,
           count(*) FILTER (WHERE region IS NOT NULL) AS named,
           coalesce(sum(deals) FILTER (WHERE region IS NULL), 0) AS null_deals
    FROM regions
), others AS (
    SELECT CASE WHEN null_deals > 0 OR named > 5 THEN 1 ELSE 0 END AS n FROM top
), lc AS (
    SELECT client_id, max(close_date) AS last_close FROM deals
    WHERE client_id IS NOT NULL AND close_date IS NOT NULL GROUP BY client_id
), ev AS (
    SELECT created_at AS d FROM accounts WHERE created_at IS NOT NULL
    UNION ALL
    SELECT coalesce(lc.last_close, a.created_at) FROM accounts a LEFT JOIN lc ON a.client_id = lc.client_id
    WHERE a.is_active = false AND coalesce(lc.last_close, a.created_at) IS NOT NULL
), joined AS (
    SELECT count(*) AS n FROM deals d
    JOIN accounts a ON d.client_id = a.client_id JOIN programs p ON d.program_id = p.program_id
)
SELECT 'kpi_cards' AS dataset, 1 AS row_count
UNION ALL SELECT 'kpi_deltas', 4
UNION ALL SELECT 'kpi_trends', 13
UNION ALL SELECT 'revenue_vs_target', 3
UNION ALL SELECT 'top_regions_with_others', (SELECT shown FROM top) + (SELECT n FROM others)
UNION ALL SELECT 'program_mix', (SELECT count(DISTINCT p.program_name) FROM won_q3 w JOIN programs p ON w.program_id = p.program_id)
UNION ALL SELECT 'funnel_conversion', 5
UNION ALL SELECT 'client_acquisition', (SELECT count(DISTINCT strftime(d, '%Y-%m')) FROM ev WHERE d BETWEEN DATE '2025-07-01' AND DATE '2025-09-30')
UNION ALL SELECT 'recent_deals_feed', (SELECT least(n, 10) FROM joined)
