-- Trips per day and coded duration band.
WITH t AS (
  SELECT CAST(substr(starttime, 1, 10) AS DATE) AS date, tripduration AS duration FROM bike_trips
  WHERE source_file IN ('tripdata_201903.csv', 'tripdata_201904.csv', 'tripdata_201905.csv', 'tripdata_201906.csv',
    'tripdata_201907.csv', 'tripdata_201908.csv', 'tripdata_201909.csv', 'tripdata_201910.csv', 'tripdata_201911.csv',
    'tripdata_202003.csv', 'tripdata_202004.csv', 'tripdata_202005.csv', 'tripdata_202006.csv',
    'tripdata_202007.csv', 'tripdata_202008.csv', 'tripdata_202009.csv', 'tripdata_202010.csv', 'tripdata_202011.csv')
), g AS (
  SELECT date, count(*) AS day_trips,
         count_if(duration >= 0 AND duration <= 300) AS b1,
         count_if(duration > 300 AND duration <= 600) AS b2,
         count_if(duration > 600 AND duration <= 900) AS b3,
         count_if(duration > 600 AND duration <= 1200) AS b4,
         count_if(duration > 1200) AS b5
  FROM t GROUP BY date
), l AS (
  SELECT date, 'range_1' AS band, b1 AS trips, day_trips FROM g
  UNION ALL SELECT date, 'range_2', b2, day_trips FROM g
  UNION ALL SELECT date, 'range_3', b3, day_trips FROM g
  UNION ALL SELECT date, 'range_4', b4, day_trips FROM g
  UNION ALL SELECT date, 'range_5', b5, day_trips FROM g
)
SELECT date, band, CAST(trips AS BIGINT) AS trips, CAST(day_trips AS BIGINT) AS day_trips,
       printf('%.2f', trips::DOUBLE / day_trips)::DOUBLE AS share
FROM l WHERE trips > 0
