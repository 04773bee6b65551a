-- A site's 2020 daily count beside its aligned 2019 days.
WITH b0 AS (SELECT DISTINCT id, site, date, counts, status FROM bike_counts
), B AS (
  SELECT id, site, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS reading_start,
         counts, status
  FROM b0
), g AS (
  SELECT site, CAST(reading_start AS DATE) AS date, CAST(sum(counts) AS BIGINT) AS count FROM B WHERE counts IS NOT NULL GROUP BY 1, 2
)
SELECT a.date, a.site, a.count, b.count AS baseline_count
FROM g a JOIN g b ON a.site = b.site AND weekofyear(a.date) = weekofyear(b.date) AND isodow(a.date) = isodow(b.date)
WHERE year(a.date) = 2020 AND year(b.date) = 2019
