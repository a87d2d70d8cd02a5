-- Entries traced to their list and snapshot, with the list week read as a date.
WITH traced AS (
    SELECT e.*, l.list_id,
           CASE WHEN regexp_full_match(s.published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(s.published_date AS DATE) END AS week
    FROM entries e
    JOIN lists l ON e.parent_id = l.row_id
    JOIN snapshots s ON l.parent_id = s.row_id
),
rows AS (SELECT * FROM traced WHERE week IS NOT NULL AND title IS NOT NULL),
firsts AS (SELECT title, MIN(week) AS first_week FROM rows GROUP BY title)
SELECT f.title, f.first_week, MIN(r.rank)::BIGINT AS best_rank,
       COUNT(DISTINCT r.list_id)::BIGINT AS lists
FROM firsts f JOIN rows r ON r.title = f.title AND r.week = f.first_week
GROUP BY f.title, f.first_week
