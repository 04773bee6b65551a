-- Trips per day with a companion: same stations, another bike, starts and stops at most a minute apart.
WITH d AS (SELECT DISTINCT * FROM bike_trips
), chk AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp FROM d
), L AS (
  SELECT tripduration, st AS starttime, sp AS stoptime, start_station_id, start_station_name, start_station_latitude,
         start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         bikeid, usertype, birth_year, gender, source_file,
         regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 1) || '-' || regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 2) AS file_month
  FROM chk WHERE st IS NOT NULL AND sp IS NOT NULL AND tripduration >= 0
), r AS (SELECT *, row_number() OVER () AS id FROM L WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
), m AS (
  SELECT DISTINCT a.id FROM r a JOIN r b ON a.start_station_id = b.start_station_id AND a.end_station_id = b.end_station_id AND a.bikeid <> b.bikeid
    AND b.starttime BETWEEN a.starttime - INTERVAL 60 SECOND AND a.starttime + INTERVAL 60 SECOND
    AND b.stoptime BETWEEN a.stoptime - INTERVAL 60 SECOND AND a.stoptime + INTERVAL 60 SECOND
)
SELECT starttime::DATE AS date, count(*) AS trips, count(m.id) AS together, count(m.id) / count(*) AS share
FROM r LEFT JOIN m ON r.id = m.id GROUP BY 1
