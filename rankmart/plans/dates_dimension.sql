SELECT (d - DATE '2020-11-01' + 1)::BIGINT AS date_id, d::DATE AS date,
       year(d)::BIGINT AS year, month(d)::BIGINT AS month, day(d)::BIGINT AS day,
       dayofweek(d)::BIGINT AS day_of_week, quarter(d)::BIGINT AS quarter
FROM (SELECT CAST(generate_series AS DATE) AS d
      FROM generate_series(DATE '2020-11-01', DATE '2024-02-28', INTERVAL 1 DAY))
