-- Daily trips beside citywide subway entries and exits.
WITH t AS (SELECT CAST(substr(starttime, 1, 10) AS DATE) AS date, tripduration AS duration FROM bike_trips WHERE source_file IN ('tripdata_201903.csv', 'tripdata_201904.csv', 'tripdata_201905.csv', 'tripdata_201906.csv', 'tripdata_201907.csv', 'tripdata_201908.csv', 'tripdata_201909.csv', 'tripdata_201910.csv', 'tripdata_201911.csv', 'tripdata_202003.csv', 'tripdata_202004.csv', 'tripdata_202005.csv', 'tripdata_202006.csv', 'tripdata_202007.csv', 'tripdata_202008.csv', 'tripdata_202009.csv', 'tripdata_202010.csv', 'tripdata_202011.csv')), d AS (SELECT date, count(*) AS trips, printf('%.2f', sum(duration)::DOUBLE / count(*))::DOUBLE AS avg_duration FROM t GROUP BY date), t0 AS (
  SELECT CAST(date AS DATE) AS date, borough,
         CASE WHEN regexp_full_match(entries, '-?[0-9]+') THEN CAST(entries AS BIGINT) END AS e,
         CASE WHEN regexp_full_match(exits, '-?[0-9]+') THEN CAST(exits AS BIGINT) END AS x
  FROM turnstile_counts
  WHERE borough IS NOT NULL AND borough NOT IN ('', 'NULL')
), TB AS (
  SELECT date, borough, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits
  FROM t0 GROUP BY date, borough HAVING sum(e) IS NOT NULL AND sum(x) IS NOT NULL
), TD AS (SELECT date, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits FROM TB GROUP BY date)
SELECT d.date, d.trips, d.avg_duration, TD.entries, TD.exits FROM d JOIN TD ON d.date = TD.date
