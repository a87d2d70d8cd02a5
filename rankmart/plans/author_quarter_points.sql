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
best AS (
    SELECT title, author, year(week)::BIGINT AS year, quarter(week)::BIGINT AS quarter,
           MIN(rank) AS best_rank
    FROM kept
    WHERE week >= DATE '2021-01-01' AND week < DATE '2024-01-01'
    GROUP BY ALL
)
SELECT author, year, quarter,
       SUM(CASE best_rank WHEN 1 THEN 5 WHEN 2 THEN 4 WHEN 3 THEN 3 WHEN 4 THEN 2
                          WHEN 5 THEN 1 ELSE 0 END)::BIGINT AS total_points
FROM best
GROUP BY ALL
