-- Reported, missing, null and doubled intervals per site and day.
WITH b0 AS (SELECT DISTINCT id, site, date, counts, status FROM bike_counts
), B AS (
  SELECT id, site, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS reading_start,
         counts, status
  FROM b0
)
SELECT site, CAST(reading_start AS DATE) AS date, count(*) AS readings, count(DISTINCT reading_start) AS intervals,
       96 - count(DISTINCT reading_start) AS missing_intervals, count_if(counts IS NULL) AS null_readings,
       count(*) - count(DISTINCT reading_start) AS doubled_readings
FROM B GROUP BY 1, 2
