-- Connected groups of stations named by their smallest id.
WITH RECURSIVE d AS (SELECT DISTINCT * FROM bike_trips
), chk AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp FROM d
), L AS (
  SELECT tripduration, st AS starttime, sp AS stoptime, start_station_id, start_station_name, start_station_latitude,
         start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         bikeid, usertype, birth_year, gender, source_file,
         regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 1) || '-' || regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 2) AS file_month
  FROM chk WHERE st IS NOT NULL AND sp IS NOT NULL AND tripduration >= 0
), nodes AS (
  SELECT start_station_id AS node FROM L WHERE start_station_id IS NOT NULL
  UNION SELECT end_station_id FROM L WHERE end_station_id IS NOT NULL
), e AS (
  SELECT start_station_id AS src, end_station_id AS dst FROM L
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_id <> end_station_id
  UNION SELECT end_station_id, start_station_id FROM L
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_id <> end_station_id
), r(node, label) AS (
  SELECT node, node FROM nodes
  UNION SELECT e.dst, r.label FROM r JOIN e ON r.node = e.src
), c AS (SELECT node, min(label) AS component_id FROM r GROUP BY node)
SELECT node AS station_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c
