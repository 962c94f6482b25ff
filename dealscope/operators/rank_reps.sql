-- Reps ranked by all-time won revenue (null values as 0); ties share a rank.
WITH g AS (
    SELECT r.rep_id, r.full_name AS rep,
           sum(CASE WHEN lower(regexp_replace(d.stage, '^\s+|\s+$', '', 'g')) = 'closed won'
                    THEN coalesce(d.deal_value, 0) ELSE 0 END) AS revenue
    FROM deals d JOIN sales_reps r ON d.rep_id = r.rep_id
    GROUP BY r.rep_id, r.full_name
)
SELECT rep_id, rep, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM g
