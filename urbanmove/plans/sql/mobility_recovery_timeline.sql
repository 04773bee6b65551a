-- Low point, half recovery and last weekly level of each travel mode and agency.
WITH d AS (SELECT DISTINCT * FROM bike_trips
), chk AS (
  SELECT *, CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%g') END AS st, CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%g') END AS sp FROM d
), L AS (
  SELECT tripduration, st AS starttime, sp AS stoptime, start_station_id, start_station_name, start_station_latitude,
         start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         bikeid, usertype, birth_year, gender, source_file,
         regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 1) || '-' || regexp_extract(source_file, '([0-9]{4})([0-9]{2})', 2) AS file_month
  FROM chk WHERE st IS NOT NULL AND sp IS NOT NULL AND tripduration >= 0
), b0 AS (SELECT DISTINCT id, site, date, counts, status FROM bike_counts
), B AS (
  SELECT id, site, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS reading_start,
         counts, status
  FROM b0
), t0 AS (
  SELECT CAST(date AS DATE) AS date, borough,
         CASE WHEN regexp_full_match(entries, '-?[0-9]+') THEN CAST(entries AS BIGINT) END AS e,
         CASE WHEN regexp_full_match(exits, '-?[0-9]+') THEN CAST(exits AS BIGINT) END AS x
  FROM turnstile_counts
  WHERE borough IS NOT NULL AND borough NOT IN ('', 'NULL')
), TB AS (
  SELECT date, borough, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits
  FROM t0 GROUP BY date, borough HAVING sum(e) IS NOT NULL AND sum(x) IS NOT NULL
), TD AS (SELECT date, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits FROM TB GROUP BY date), DT AS (SELECT CAST(starttime AS DATE) AS date, count(*) AS trips FROM L GROUP BY 1), DB AS (SELECT CAST(reading_start AS DATE) AS date, CAST(sum(counts) AS BIGINT) AS count FROM B WHERE counts IS NOT NULL GROUP BY 1), u AS (
  SELECT date, 'trips' AS m, trips AS v FROM DT UNION ALL SELECT date, 'subway', entries FROM TD
  UNION ALL SELECT date, 'bicycle', count FROM DB
), w AS (
  SELECT date, sum(CASE WHEN m = 'trips' THEN v END) AS t, sum(CASE WHEN m = 'subway' THEN v END) AS s,
         sum(CASE WHEN m = 'bicycle' THEN v END) AS b FROM u GROUP BY date
), j AS (
  SELECT a.date, a.t::DOUBLE / nullif(p.t, 0) AS trips_index, a.s::DOUBLE / nullif(p.s, 0) AS subway_index,
         a.b::DOUBLE / nullif(p.b, 0) AS bicycle_index
  FROM w a JOIN w p ON weekofyear(a.date) = weekofyear(p.date) AND isodow(a.date) = isodow(p.date)
   AND isoyear(p.date) = isoyear(a.date) - 1
  WHERE year(a.date) = 2020 AND year(p.date) = 2019
), r0 AS (
  SELECT DISTINCT agency, mode, strptime(date, '%m/%d/%Y')::DATE AS date, current, baseline FROM transit_ridership
), LR AS (SELECT * FROM r0 WHERE (agency, date) IN (SELECT (agency, date) FROM r0 GROUP BY agency, date HAVING count(*) = 1)), s AS (
  SELECT 'trips' AS series, date, trips_index AS i FROM j UNION ALL SELECT 'subway', date, subway_index FROM j
  UNION ALL SELECT 'bicycle', date, bicycle_index FROM j UNION ALL SELECT agency, date, current::DOUBLE / nullif(baseline, 0) FROM LR
), levels AS (
  SELECT series, date, avg(i) OVER wk AS level FROM s WHERE i IS NOT NULL
  WINDOW wk AS (PARTITION BY series ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) QUALIFY count(*) OVER wk = 7
), low AS (
  SELECT series, date AS low_date, level AS low_level FROM levels
  QUALIFY row_number() OVER (PARTITION BY series ORDER BY round(level, 9), date) = 1
)
SELECT low.series, low_date, low_level,
       min(CASE WHEN date > low_date AND round(level, 9) >= round((1 + low_level) / 2, 9) THEN date END) AS half_date,
       max(date) AS last_date, arg_max(level, date) AS last_level
FROM low JOIN levels ON low.series IS NOT DISTINCT FROM levels.series GROUP BY low.series, low_date, low_level
