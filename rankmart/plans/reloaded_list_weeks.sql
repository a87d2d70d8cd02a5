WITH groups AS (
    SELECT s.published_date, l.list_id, l.load_id, l.row_id AS list_row_id
    FROM lists l JOIN snapshots s ON l.parent_id = s.row_id
    WHERE s.published_date IS NOT NULL AND l.list_id IS NOT NULL
),
reloaded AS (
    SELECT published_date, list_id, COUNT(DISTINCT load_id)::BIGINT AS loads
    FROM groups GROUP BY ALL HAVING COUNT(DISTINCT load_id) >= 2
)
SELECT r.published_date, r.list_id, r.loads,
       (SELECT COUNT(*) FROM entries e JOIN groups g ON e.parent_id = g.list_row_id
        WHERE g.published_date = r.published_date AND g.list_id = r.list_id)::BIGINT AS entry_rows
FROM reloaded r
