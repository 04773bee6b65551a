-- Trip start text beside its date.
SELECT starttime, CAST(substr(starttime, 1, 10) AS DATE) AS date FROM bike_trips
