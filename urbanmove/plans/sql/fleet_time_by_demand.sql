-- Time per year during which at least n trips were under way.
WITH d AS (SELECT DISTINCT * FROM bike_trips
), chk AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp FROM d
), L AS (
  SELECT tripduration, st AS starttime, sp AS stoptime, start_station_id, start_station_name, start_station_latitude,
         start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         bikeid, usertype, birth_year, gender, source_file,
         regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 1) || '-' || regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 2) AS file_month
  FROM chk WHERE st IS NOT NULL AND sp IS NOT NULL AND tripduration >= 0
), w AS (SELECT * FROM L WHERE stoptime > starttime), e AS (
  SELECT starttime AS moment, 1 AS change FROM w UNION ALL SELECT stoptime, -1 FROM w
  UNION ALL SELECT make_timestamp(y::BIGINT, 1, 1, 0, 0, 0.0), 0
  FROM (SELECT unnest(generate_series((SELECT min(year(starttime)) FROM w), (SELECT max(year(stoptime)) + 1 FROM w))) AS y)
), s AS (SELECT moment, sum(change) AS change FROM e GROUP BY 1
), t AS (SELECT year(moment) AS year, sum(change) OVER (ORDER BY moment) AS n, date_diff('millisecond', moment, lead(moment) OVER (ORDER BY moment)) AS ms FROM s
), k AS (SELECT year, unnest(generate_series(1, max(n)::BIGINT)) AS trips_under_way FROM t GROUP BY 1)
SELECT k.year::INT AS year, trips_under_way, sum(ms)::BIGINT AS milliseconds
FROM k JOIN t ON t.year = k.year AND t.n >= trips_under_way GROUP BY 1, 2
