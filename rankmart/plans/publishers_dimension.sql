SELECT ROW_NUMBER() OVER (ORDER BY publisher ASC NULLS LAST)::BIGINT AS id,
       publisher AS publisher_name
FROM (SELECT DISTINCT publisher FROM entries)
