-- Departures, arrivals and net gain per station and day.
WITH d AS (SELECT DISTINCT * FROM bike_trips
), chk AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp FROM d
), L AS (
  SELECT tripduration, st AS starttime, sp AS stoptime, start_station_id, start_station_name, start_station_latitude,
         start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         bikeid, usertype, birth_year, gender, source_file,
         regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 1) || '-' || regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 2) AS file_month
  FROM chk WHERE st IS NOT NULL AND sp IS NOT NULL AND tripduration >= 0
), s AS (
  SELECT start_station_id AS station_id, CAST(starttime AS DATE) AS date, 1 AS d, 0 AS a FROM L WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(stoptime AS DATE), 0, 1 FROM L WHERE end_station_id IS NOT NULL
)
SELECT station_id, date, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM s GROUP BY 1, 2
