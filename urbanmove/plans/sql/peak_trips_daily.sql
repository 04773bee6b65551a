-- Largest number of trips under way at one moment of each day, and the first such moment.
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
  UNION ALL SELECT unnest(generate_series(min(starttime)::DATE::TIMESTAMP, max(stoptime), INTERVAL 1 DAY)), 0 FROM w
), levels AS (SELECT DISTINCT moment, sum(change) OVER (ORDER BY moment) AS n FROM e)
SELECT moment::DATE AS date, n::BIGINT AS peak_trips, moment AS peak_at
FROM levels QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY n DESC, moment) = 1 AND n > 0
