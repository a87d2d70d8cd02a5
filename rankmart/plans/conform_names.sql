WITH names AS (
    SELECT kind, name, COUNT(*) AS entry_rows, lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS plain
    FROM (SELECT 'author' AS kind, author AS name FROM entries UNION ALL SELECT 'publisher', publisher FROM entries)
    WHERE name IS NOT NULL GROUP BY kind, name
)
SELECT kind, name, FIRST_VALUE(name) OVER (PARTITION BY kind, plain ORDER BY entry_rows DESC, name) AS standard_name, entry_rows
FROM names
