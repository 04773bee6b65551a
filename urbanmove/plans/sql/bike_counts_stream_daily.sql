-- Per site and day over distinct reading ids: readings, null readings and the sum of present counts.
WITH b0 AS (SELECT DISTINCT id, site, date, counts FROM bike_counts
), B AS (
  SELECT id, site,
         CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)')
              THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS reading_start, counts
  FROM b0
)
SELECT site, CAST(reading_start AS DATE) AS date, count(*) AS readings, count_if(counts IS NULL) AS nulls,
       CAST(sum(counts) AS BIGINT) AS total
FROM B GROUP BY 1, 2
