-- Lowest and highest balance of arrivals less departures per station and day, as bikes and docks needed in the morning.
WITH d AS (SELECT DISTINCT * FROM bike_trips
), chk AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp FROM d
), L AS (
  SELECT tripduration, st AS starttime, sp AS stoptime, start_station_id, start_station_name, start_station_latitude,
         start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         bikeid, usertype, birth_year, gender, source_file,
         regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 1) || '-' || regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 2) AS file_month
  FROM chk WHERE st IS NOT NULL AND sp IS NOT NULL AND tripduration >= 0
), e AS (
  SELECT start_station_id AS station_id, starttime AS moment, -1 AS change FROM L
  UNION ALL SELECT end_station_id, stoptime, 1 FROM L
), b AS (
  SELECT DISTINCT station_id, moment, sum(change) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance
  FROM e WHERE station_id IS NOT NULL
)
SELECT station_id, moment::DATE AS date, greatest(-min(balance), 0)::BIGINT AS bikes_needed, greatest(max(balance), 0)::BIGINT AS docks_needed,
       CASE WHEN min(balance) < 0 THEN arg_min(moment, (balance, moment)) END AS lowest_at
FROM b GROUP BY 1, 2
