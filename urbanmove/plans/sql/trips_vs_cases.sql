-- 2020 daily trips beside citywide new and cumulative cases.
WITH t AS (
  SELECT CAST(substr(starttime, 1, 10) AS DATE) AS date, tripduration AS duration FROM bike_trips
  WHERE source_file IN ('tripdata_201903.csv', 'tripdata_201904.csv', 'tripdata_201905.csv', 'tripdata_201906.csv',
    'tripdata_201907.csv', 'tripdata_201908.csv', 'tripdata_201909.csv', 'tripdata_201910.csv', 'tripdata_201911.csv',
    'tripdata_202003.csv', 'tripdata_202004.csv', 'tripdata_202005.csv', 'tripdata_202006.csv',
    'tripdata_202007.csv', 'tripdata_202008.csv', 'tripdata_202009.csv', 'tripdata_202010.csv', 'tripdata_202011.csv')
), d AS (
  SELECT date, count(*) AS trips, printf('%.2f', sum(duration)::DOUBLE / count(*))::DOUBLE AS avg_duration FROM t GROUP BY date
), c AS (SELECT *, strptime(date_of_interest, '%m/%d/%Y')::DATE AS cd FROM case_counts
), s AS (
  SELECT cd AS date, case_count, sum(case_count) OVER (ORDER BY cd RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM c
)
SELECT d.date, d.trips, d.avg_duration, s.case_count AS new_cases, CAST(s.cum AS BIGINT) AS cumulative_cases
FROM d JOIN s ON d.date = s.date WHERE year(d.date) = 2020
