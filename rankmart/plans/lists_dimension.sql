SELECT DISTINCT list_id AS id, list_name, display_name, updated
FROM lists
WHERE list_id IS NOT NULL
