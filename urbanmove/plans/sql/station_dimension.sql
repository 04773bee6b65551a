-- One row per station with its usual name and position, span and traffic.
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
  SELECT start_station_id AS station_id, start_station_name AS name, start_station_latitude AS lat, start_station_longitude AS lon,
         CAST(starttime AS DATE) AS date, 1 AS dep FROM L WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude, CAST(stoptime AS DATE), 0
  FROM L WHERE end_station_id IS NOT NULL
), n AS (
  SELECT station_id, name, row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, name) AS k
  FROM s WHERE name IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT station_id, lat, lon, row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, lat, lon) AS k
  FROM s WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3
), t AS (
  SELECT station_id, min(date) AS first_seen, max(date) AS last_seen, CAST(sum(dep) AS BIGINT) AS departures,
         CAST(sum(1 - dep) AS BIGINT) AS arrivals FROM s GROUP BY 1
)
SELECT t.station_id, n.name, p.lat AS latitude, p.lon AS longitude, first_seen, last_seen, departures, arrivals
FROM t LEFT JOIN n ON n.station_id = t.station_id AND n.k = 1 LEFT JOIN p ON p.station_id = t.station_id AND p.k = 1
