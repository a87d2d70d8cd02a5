SELECT title, COUNT(DISTINCT author)::BIGINT AS authors
FROM entries
WHERE title IS NOT NULL AND author IS NOT NULL
GROUP BY title
HAVING COUNT(DISTINCT author) >= 2
