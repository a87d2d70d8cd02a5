-- Entries traced to their list and snapshot, with the list week read as a date.
WITH traced AS (
    SELECT e.title, e.rank, e.rank_last_week, l.list_id,
           CASE WHEN regexp_full_match(s.published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(s.published_date AS DATE) END AS week
    FROM entries e
    JOIN lists l ON e.parent_id = l.row_id
    JOIN snapshots s ON l.parent_id = s.row_id
),
rows AS (
    SELECT * FROM traced
    WHERE week IS NOT NULL AND list_id IS NOT NULL AND title IS NOT NULL
      AND rank_last_week IS NOT NULL
),
checked AS (
    SELECT r.* FROM rows r
    WHERE EXISTS (SELECT 1 FROM traced p WHERE p.list_id = r.list_id
                                           AND p.week = r.week - INTERVAL 7 DAY)
      -- The title was not listed a week before, or its rank then is known.
      AND (SELECT COUNT(*) = 0 OR COUNT(p.rank) > 0 FROM traced p
           WHERE p.list_id = r.list_id AND p.title = r.title AND p.week = r.week - INTERVAL 7 DAY)
)
SELECT c.list_id, c.week::DATE AS week, COUNT(*)::BIGINT AS checked,
       SUM(CASE WHEN c.rank_last_week <> COALESCE(
               (SELECT MIN(p.rank) FROM traced p
                WHERE p.list_id = c.list_id AND p.title = c.title
                  AND p.week = c.week - INTERVAL 7 DAY), 0) THEN 1 ELSE 0 END)::BIGINT AS mismatches
FROM checked c
GROUP BY c.list_id, c.week
