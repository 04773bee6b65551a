-- Monthly Pearson correlation of daily new cases with each travel series in 2020.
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
), c0 AS (
  SELECT DISTINCT strptime(date_of_interest, '%m/%d/%Y')::DATE AS date, case_count, hospitalized_count, death_count,
         bx_case_count, bk_case_count, mn_case_count, qn_case_count, si_case_count
  FROM case_counts
), LC AS (SELECT * FROM c0 WHERE date IN (SELECT date FROM c0 GROUP BY date HAVING count(*) = 1)), t0 AS (
  SELECT CAST(date AS DATE) AS date, borough,
         CASE WHEN regexp_full_match(entries, '-?[0-9]+') THEN CAST(entries AS BIGINT) END AS e,
         CASE WHEN regexp_full_match(exits, '-?[0-9]+') THEN CAST(exits AS BIGINT) END AS x
  FROM turnstile_counts
  WHERE borough IS NOT NULL AND borough NOT IN ('', 'NULL')
), TB AS (
  SELECT date, borough, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits
  FROM t0 GROUP BY date, borough HAVING sum(e) IS NOT NULL AND sum(x) IS NOT NULL
), TD AS (SELECT date, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits FROM TB GROUP BY date), DT AS (SELECT CAST(starttime AS DATE) AS date, count(*) AS trips FROM L GROUP BY 1), DB AS (SELECT CAST(reading_start AS DATE) AS date, CAST(sum(counts) AS BIGINT) AS count FROM B WHERE counts IS NOT NULL GROUP BY 1), u AS (
  SELECT date, 'trips' AS series, trips AS v FROM DT UNION ALL SELECT date, 'subway', entries FROM TD
  UNION ALL SELECT date, 'bicycle', count FROM DB
), j AS (
  SELECT strftime(u.date, '%Y-%m') AS month, series, v::DOUBLE AS x, LC.case_count::DOUBLE AS y
  FROM u JOIN LC ON u.date = LC.date
  WHERE v IS NOT NULL AND LC.case_count IS NOT NULL AND year(u.date) = 2020
)
SELECT month, series, count(*) AS days,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM j GROUP BY 1, 2
