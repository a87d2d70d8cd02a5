-- Lists with their list week read as a date; a list without entries counts none.
WITH placed AS (
    SELECT l.row_id, l.load_id, l.list_id,
           CASE WHEN regexp_full_match(s.published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(s.published_date AS DATE) END AS week
    FROM lists l
    JOIN snapshots s ON l.parent_id = s.row_id
)
SELECT p.list_id, p.week::DATE AS week, COUNT(e.row_id)::BIGINT AS entries,
       COUNT(DISTINCT e.title)::BIGINT AS titles, COUNT(DISTINCT p.load_id)::BIGINT AS loads
FROM placed p
LEFT JOIN entries e ON e.parent_id = p.row_id
WHERE p.week IS NOT NULL AND p.list_id IS NOT NULL
GROUP BY p.list_id, p.week
