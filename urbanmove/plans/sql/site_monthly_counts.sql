-- Total and mean daily count per site and month.
WITH b0 AS (SELECT DISTINCT id, site, date, counts, status FROM bike_counts
), B AS (
  SELECT id, site, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS reading_start,
         counts, status
  FROM b0
)
SELECT site, strftime(reading_start, '%Y-%m') AS month, count(DISTINCT CAST(reading_start AS DATE)) AS days,
       CAST(sum(counts) AS BIGINT) AS total, sum(counts)::DOUBLE / count(DISTINCT CAST(reading_start AS DATE)) AS avg_daily
FROM B WHERE counts IS NOT NULL GROUP BY 1, 2
