-- Daily trips and their running total.
WITH t AS (SELECT CAST(substr(starttime, 1, 10) AS DATE) AS date, tripduration AS duration FROM bike_trips), d AS (SELECT date, count(*) AS trips, printf('%.2f', sum(duration)::DOUBLE / count(*))::DOUBLE AS avg_duration FROM t GROUP BY date)
SELECT date, trips, CAST(sum(trips) OVER (ORDER BY date) AS BIGINT) AS cumulative_trips FROM d
