WITH wins AS (
    SELECT client_id, close_date, deal_id FROM deals
    WHERE lower(trim(stage, E' \t\n\r')) = 'closed won' AND close_date IS NOT NULL AND client_id IS NOT NULL),
found AS (
    SELECT d.deal_id, max(struct_pack(day := w.close_date, id := w.deal_id)) AS win
    FROM deals d JOIN wins w ON w.client_id = d.client_id AND w.close_date < d.created_at AND w.deal_id <> d.deal_id
    GROUP BY d.deal_id)
SELECT d.deal_id, d.client_id, d.created_at, win.id AS last_win_id, win.day AS last_win_date, d.created_at - win.day AS days_since_win
FROM deals d LEFT JOIN found USING (deal_id)
