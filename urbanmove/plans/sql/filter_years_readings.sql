-- Distinct readings dated in 2019 or 2020.
WITH b0 AS (SELECT DISTINCT id, site, date, counts, status FROM bike_counts
), B AS (
  SELECT id, site, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS reading_start, counts, status FROM b0
)
SELECT *, CAST(reading_start AS DATE) AS date FROM B WHERE year(reading_start) IN (2019, 2020)
