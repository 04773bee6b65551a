-- Every trip of the monthly files with its day's trip count.
WITH t AS (SELECT CAST(substr(starttime, 1, 10) AS DATE) AS date, tripduration AS duration FROM bike_trips WHERE source_file IN ('tripdata_201903.csv', 'tripdata_201904.csv', 'tripdata_201905.csv', 'tripdata_201906.csv', 'tripdata_201907.csv', 'tripdata_201908.csv', 'tripdata_201909.csv', 'tripdata_201910.csv', 'tripdata_201911.csv', 'tripdata_202003.csv', 'tripdata_202004.csv', 'tripdata_202005.csv', 'tripdata_202006.csv', 'tripdata_202007.csv', 'tripdata_202008.csv', 'tripdata_202009.csv', 'tripdata_202010.csv', 'tripdata_202011.csv'))
SELECT date, duration, count(*) OVER (PARTITION BY date) AS day_trips FROM t
