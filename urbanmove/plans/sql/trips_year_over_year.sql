-- 2020 daily trips beside every 2019 day with the same ISO week and weekday.
WITH t AS (
  SELECT CAST(substr(starttime, 1, 10) AS DATE) AS date, tripduration AS duration FROM bike_trips
  WHERE source_file IN ('tripdata_201903.csv', 'tripdata_201904.csv', 'tripdata_201905.csv', 'tripdata_201906.csv',
    'tripdata_201907.csv', 'tripdata_201908.csv', 'tripdata_201909.csv', 'tripdata_201910.csv', 'tripdata_201911.csv',
    'tripdata_202003.csv', 'tripdata_202004.csv', 'tripdata_202005.csv', 'tripdata_202006.csv',
    'tripdata_202007.csv', 'tripdata_202008.csv', 'tripdata_202009.csv', 'tripdata_202010.csv', 'tripdata_202011.csv')
), d AS (
  SELECT date, count(*) AS trips, printf('%.2f', sum(duration)::DOUBLE / count(*))::DOUBLE AS avg_duration FROM t GROUP BY date
)
SELECT a.date, a.trips, a.avg_duration, b.trips AS baseline_trips, b.avg_duration AS baseline_avg_duration
FROM d a JOIN d b ON weekofyear(a.date) = weekofyear(b.date) AND isodow(a.date) = isodow(b.date)
WHERE year(a.date) = 2020 AND year(b.date) = 2019
