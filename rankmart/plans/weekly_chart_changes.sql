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
both_weeks AS (
    -- Each title's weeks and the weeks right behind them.
    SELECT DISTINCT c.list_id, c.title, n.week, n.number
    FROM charted c JOIN weeks w USING (list_id, week)
    JOIN weeks n ON n.list_id = w.list_id AND n.number IN (w.number, w.number + 1)
    WHERE n.number > 1
)
SELECT b.list_id, b.week, b.title, now.rank, last.rank AS previous_rank,
       CASE WHEN now.title IS NULL THEN 'dropped'
            WHEN last.title IS NOT NULL THEN CASE WHEN now.rank < last.rank THEN 'up' WHEN now.rank > last.rank THEN 'down'
                                                  WHEN now.rank = last.rank THEN 'same' END
            WHEN EXISTS (SELECT 1 FROM charted e WHERE e.list_id = b.list_id AND e.title = b.title AND e.week < b.week)
            THEN 'returned' ELSE 'new' END AS change
FROM both_weeks b JOIN weeks p ON p.list_id = b.list_id AND p.number = b.number - 1
LEFT JOIN charted now ON now.list_id = b.list_id AND now.title = b.title AND now.week = b.week
LEFT JOIN charted last ON last.list_id = b.list_id AND last.title = b.title AND last.week = p.week
