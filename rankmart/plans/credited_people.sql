WITH credited AS (
    SELECT title, rank, list_distinct(list_filter(list_transform(
               regexp_split_to_array(author, ' and | with '), lambda p: trim(p, ' ')), lambda p: p <> '')) AS people
    FROM entries WHERE author IS NOT NULL AND title IS NOT NULL
),
each AS (SELECT title, rank, len(people) > 1 AS joint, unnest(people) AS person FROM credited)
SELECT person, COUNT(DISTINCT title) AS titles, COUNT(DISTINCT title) FILTER (joint) AS joint_titles, MIN(rank) AS best_rank
FROM each GROUP BY person
