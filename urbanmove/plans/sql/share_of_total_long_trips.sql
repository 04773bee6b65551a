-- Per day: trips, trips above 20 minutes and their share.
WITH t AS (SELECT CAST(substr(starttime, 1, 10) AS DATE) AS date, tripduration AS duration FROM bike_trips)
SELECT date, count(*) AS trips, count_if(duration > 1200) AS matching,
printf('%.2f', count_if(duration > 1200)::DOUBLE / count(*))::DOUBLE AS long_share FROM t GROUP BY date
