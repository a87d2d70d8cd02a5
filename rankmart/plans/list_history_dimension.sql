WITH named AS (
    SELECT l.list_id, TRY_CAST(s.published_date AS DATE) AS week, l.list_name, l.display_name, l.updated,
           ROW_NUMBER() OVER (PARTITION BY l.list_id, s.published_date
                              ORDER BY l.list_name NULLS LAST, l.display_name NULLS LAST, l.updated NULLS LAST) AS place
    FROM lists l JOIN snapshots s ON l.parent_id = s.row_id
    WHERE l.list_id IS NOT NULL AND regexp_full_match(s.published_date, '\d{4}-\d{2}-\d{2}')
      AND TRY_CAST(s.published_date AS DATE) IS NOT NULL
),
weeks AS (
    SELECT *, LAG((list_name, display_name, updated)) OVER w IS DISTINCT FROM (list_name, display_name, updated) AS renamed,
           ROW_NUMBER() OVER w = 1 AS first_week
    FROM named WHERE place = 1 WINDOW w AS (PARTITION BY list_id ORDER BY week)
)
SELECT list_id, week AS valid_from, (LEAD(week) OVER (PARTITION BY list_id ORDER BY week) - 1)::DATE AS valid_to,
       list_name, display_name, updated
FROM weeks WHERE renamed OR first_week
