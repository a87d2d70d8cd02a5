SELECT ROW_NUMBER() OVER (ORDER BY author ASC NULLS LAST)::BIGINT AS id, author AS name
FROM (SELECT DISTINCT author FROM entries)
