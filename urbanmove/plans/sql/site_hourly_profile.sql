-- Mean count per reading by site, day type and hour.
WITH b0 AS (SELECT DISTINCT id, site, date, counts, status FROM bike_counts
), B AS (
  SELECT id, site, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS reading_start,
         counts, status
  FROM b0
)
SELECT site, CASE WHEN isodow(reading_start) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       hour(reading_start)::INT AS hour, count(*) AS readings, avg(counts) AS avg_count
FROM B WHERE counts IS NOT NULL GROUP BY 1, 2, 3
