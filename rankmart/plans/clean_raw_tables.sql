WITH candidates AS (
    SELECT l.row_id, l.load_id, l.list_id, s.published_date, g.inserted_at
    FROM lists l JOIN snapshots s ON l.parent_id = s.row_id
    JOIN load_log g ON g.load_id = l.load_id AND g.status = 0
),
kept AS (
    SELECT * FROM candidates c
    WHERE list_id IS NULL OR published_date IS NULL
       OR NOT EXISTS (SELECT 1 FROM candidates o
                      WHERE o.list_id = c.list_id AND o.published_date = c.published_date
                        AND (o.inserted_at, o.load_id) > (c.inserted_at, c.load_id))
)
SELECT e.row_id, e.load_id, k.published_date, k.list_id, e.title, e.rank
FROM entries e JOIN kept k ON e.parent_id = k.row_id
