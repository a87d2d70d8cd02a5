-- Entries traced to their list and snapshot, with the list week read as a date.
WITH traced AS (
    SELECT e.*, l.list_id,
           CASE WHEN regexp_full_match(s.published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(s.published_date AS DATE) END AS week
    FROM entries e
    JOIN lists l ON e.parent_id = l.row_id
    JOIN snapshots s ON l.parent_id = s.row_id
),
kept AS (
    SELECT * FROM traced WHERE week BETWEEN DATE '2020-11-01' AND DATE '2024-02-28'
)
SELECT list_id, COUNT(DISTINCT title)::BIGINT AS distinct_books_count
FROM kept
GROUP BY list_id
