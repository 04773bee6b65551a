-- Every trip dated 1 March to 30 November.
SELECT * FROM (SELECT CAST(substr(starttime, 1, 10) AS DATE) AS date, tripduration AS duration FROM bike_trips) WHERE strftime(date, '%m-%d') BETWEEN '03-01' AND '11-30'
