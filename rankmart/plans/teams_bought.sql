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
),
candidates AS (
    SELECT title, rank, week FROM kept
    WHERE title IS NOT NULL AND rank IN (1, 3) AND year(week) = 2023
),
firsts AS (SELECT title, MIN(week) AS week FROM candidates GROUP BY title)
-- In a week holding both ranks either label is right; the rank-1 team is chosen.
SELECT c.title, CASE WHEN MIN(c.rank) = 1 THEN 'Jakes team' ELSE 'Petes team' END AS bought_by
FROM candidates c JOIN firsts f ON c.title = f.title AND c.week = f.week
GROUP BY c.title
