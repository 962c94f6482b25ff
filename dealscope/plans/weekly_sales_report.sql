-- Row counts of the six weekly report results for 2025-10-31.
SELECT DATE '2025-10-31' AS report_date, 'report_monthly_revenue' AS result_name,
       (SELECT count(*) FROM (
        WITH m AS (
            SELECT CAST(date_trunc('month', close_date) AS DATE) AS m0, sum(deal_value) AS revenue, count(*) AS deals
            FROM deals
            WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won'
              AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
            GROUP BY 1
        )
        SELECT strftime(m0, '%b %Y') AS month, revenue, deals FROM m ORDER BY m0
        )) AS row_count
UNION ALL
SELECT DATE '2025-10-31' AS report_date, 'report_by_program' AS result_name,
       (SELECT count(*) FROM (
        WITH g AS (
            SELECT p.program_name, sum(d.deal_value) AS revenue, count(*) AS deals, count(d.deal_value) AS n,
                   CAST(sum(d.deal_value) * 100 AS HUGEINT) AS s
            FROM deals d JOIN programs p ON d.program_id = p.program_id
            WHERE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won'
            GROUP BY p.program_name
        )
        SELECT program_name, revenue, deals,
               CASE WHEN n = 0 THEN NULL
                    ELSE (CASE WHEN s < 0 THEN -1 ELSE 1 END) * ((2 * abs(s) + 100 * n) // (200 * n)) END AS avg_deal
        FROM g
        ORDER BY revenue DESC NULLS LAST, program_name ASC NULLS FIRST
        )) AS row_count
UNION ALL
SELECT DATE '2025-10-31' AS report_date, 'report_by_region' AS result_name,
       (SELECT count(*) FROM (
        SELECT c.region, c.state, sum(d.deal_value) AS revenue, count(*) AS deals
        FROM deals d JOIN accounts c ON d.client_id = c.client_id
        WHERE lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won'
        GROUP BY c.region, c.state
        ORDER BY revenue DESC NULLS LAST, region ASC NULLS FIRST, state ASC NULLS FIRST
        LIMIT 8
        )) AS row_count
UNION ALL
SELECT DATE '2025-10-31' AS report_date, 'report_rep_performance' AS result_name,
       (SELECT count(*) FROM (
        WITH k AS (
            SELECT r.rep_id, r.full_name AS rep, d.deal_value,
                   lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) AS sk
            FROM deals d JOIN sales_reps r ON d.rep_id = r.rep_id
        ), g AS (
            SELECT rep_id, rep, count(*) FILTER (WHERE sk = 'closed won') AS won,
                   count(*) FILTER (WHERE sk = 'closed lost') AS lost,
                   sum(CASE WHEN sk = 'closed won' THEN coalesce(deal_value, 0) ELSE 0 END) AS revenue
            FROM k GROUP BY rep_id, rep
        )
        SELECT rep_id, rep, won, revenue,
               CASE WHEN won + lost = 0 THEN NULL ELSE ((2000 * won + won + lost) // (2 * (won + lost))) / 10.0 END
                   AS win_rate
        FROM g
        ORDER BY revenue DESC, rep_id ASC
        )) AS row_count
UNION ALL
SELECT DATE '2025-10-31' AS report_date, 'recent_deals' AS result_name,
       (SELECT count(*) FROM (
        SELECT d.deal_id, a.client_name, p.program_name AS program, a.region, d.deal_value, d.close_date, d.stage
        FROM deals d
        JOIN accounts a ON d.client_id = a.client_id
        JOIN programs p ON d.program_id = p.program_id
        ORDER BY d.close_date DESC NULLS LAST, d.deal_id DESC
        LIMIT 20
        )) AS row_count
UNION ALL
SELECT DATE '2025-10-31' AS report_date, 'executive_kpis' AS result_name,
       (SELECT count(*) FROM (
        WITH w AS (
            SELECT deal_value FROM deals
            WHERE lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) = 'closed won'
              AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
        )
        SELECT coalesce(sum(coalesce(deal_value, 0)), 0) AS total_rev,
               count(*) AS total_deals,
               CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(coalesce(deal_value, 0)), 0) AS DOUBLE) / count(*)
                    ELSE 0.0 END AS avg_deal
        FROM w
        )) AS row_count
