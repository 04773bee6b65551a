-- Mean great-circle distance and speed per day of measured trips.
WITH d AS (SELECT DISTINCT * FROM bike_trips
), chk AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp FROM d
), L AS (
  SELECT tripduration, st AS starttime, sp AS stoptime, start_station_id, start_station_name, start_station_latitude,
         start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         bikeid, usertype, birth_year, gender, source_file,
         regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 1) || '-' || regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 2) AS file_month
  FROM chk WHERE st IS NOT NULL AND sp IS NOT NULL AND tripduration >= 0
), m AS (
  SELECT CAST(starttime AS DATE) AS date, 2 * 6371.0 * asin(sqrt(pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2) + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude)) * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2))) AS km, tripduration FROM L
  WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
    AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
    AND start_station_id <> end_station_id
)
SELECT date, count(*) AS measured_trips, avg(km) AS mean_km,
       avg(CASE WHEN tripduration > 0 THEN km / (tripduration / 3600.0) END) AS mean_kmh
FROM m GROUP BY date
