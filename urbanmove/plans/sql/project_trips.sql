-- Every trip's start date, duration and bike.
SELECT CAST(substr(starttime, 1, 10) AS DATE) AS date, tripduration AS duration, bikeid FROM bike_trips
