WITH listed AS (
    SELECT l.row_id, l.list_id, TRY_CAST(s.published_date AS DATE) AS week
    FROM lists l JOIN snapshots s ON l.parent_id = s.row_id
    WHERE l.list_id IS NOT NULL AND regexp_full_match(s.published_date, '\d{4}-\d{2}-\d{2}')
      AND TRY_CAST(s.published_date AS DATE) IS NOT NULL
),
weeks AS (
    SELECT list_id, week, ROW_NUMBER() OVER (PARTITION BY list_id ORDER BY week) AS number
    FROM (SELECT DISTINCT list_id, week FROM listed)
),
charted AS (
    SELECT list_id, title, week, MIN(rank) AS rank
    FROM entries e JOIN listed l ON e.parent_id = l.row_id
    WHERE title IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT *, number - ROW_NUMBER() OVER (PARTITION BY list_id, title ORDER BY number) AS run
    FROM charted JOIN weeks USING (list_id, week)
)
SELECT list_id, title, MIN(week) AS first_week, MAX(week) AS last_week, COUNT(*) AS weeks, MIN(rank) AS best_rank
FROM placed GROUP BY list_id, title, run
