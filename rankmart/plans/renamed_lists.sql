SELECT list_id, COUNT(*)::BIGINT AS variants
FROM (SELECT DISTINCT list_id, list_name, display_name, updated FROM lists
      WHERE list_id IS NOT NULL)
GROUP BY list_id
HAVING COUNT(*) >= 2
