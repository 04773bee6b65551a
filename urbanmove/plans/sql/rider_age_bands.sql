-- Trips per rider age band and year with shares.
WITH d AS (SELECT DISTINCT * FROM bike_trips
), chk AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp FROM d
), L AS (
  SELECT tripduration, st AS starttime, sp AS stoptime, start_station_id, start_station_name, start_station_latitude,
         start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         bikeid, usertype, birth_year, gender, source_file,
         regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 1) || '-' || regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 2) AS file_month
  FROM chk WHERE st IS NOT NULL AND sp IS NOT NULL AND tripduration >= 0
), a AS (
  SELECT year(starttime) AS year,
         CASE WHEN birth_year < 1900 OR year(starttime) - birth_year < 0 THEN 'unknown'
              WHEN year(starttime) - birth_year < 25 THEN 'under_25'
              WHEN year(starttime) - birth_year <= 34 THEN '25_34'
              WHEN year(starttime) - birth_year <= 44 THEN '35_44'
              WHEN year(starttime) - birth_year <= 54 THEN '45_54'
              WHEN year(starttime) - birth_year <= 64 THEN '55_64'
              ELSE '65_plus' END AS age_band
  FROM L
), g AS (SELECT year, age_band, count(*) AS trips FROM a GROUP BY 1, 2)
SELECT year::INT AS year, age_band, trips, trips::DOUBLE / sum(trips) OVER (PARTITION BY year) AS share FROM g
