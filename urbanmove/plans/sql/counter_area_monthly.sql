-- Departures of the stations nearest to each counter beside its bicycles, per month.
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
), p AS (
  SELECT station_id, lat, lon, row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, lat, lon) AS k
  FROM s WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3
), c AS (SELECT DISTINCT site, latitude, longitude FROM bike_counters WHERE latitude IS NOT NULL
), area AS (
  SELECT station_id, site FROM p CROSS JOIN c WHERE k = 1
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(asin(sqrt(
    pow(sin(radians(latitude - lat) / 2), 2) + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2))), 13), site) = 1
), dep AS (SELECT site, strftime(starttime, '%Y-%m') AS month, count(*) AS departures FROM L JOIN area ON station_id = start_station_id GROUP BY 1, 2
), b AS (
  SELECT site, strftime(strptime(date, '%m/%d/%Y %I:%M:%S %p'), '%Y-%m') AS month, sum(counts)::BIGINT AS bicycle_count
  FROM (SELECT DISTINCT id, site, date, counts FROM bike_counts) WHERE counts IS NOT NULL AND site IN (SELECT site FROM c) GROUP BY 1, 2
)
SELECT site, month, coalesce(departures, 0) AS departures, bicycle_count FROM dep FULL JOIN b USING (site, month)
