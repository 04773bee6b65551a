-- Daily count per site with every counter listing's name.
WITH b0 AS (SELECT DISTINCT id, site, date, counts, status FROM bike_counts
), B AS (
  SELECT id, site, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS reading_start, counts, status FROM b0
), g AS (SELECT site, CAST(reading_start AS DATE) AS date, CAST(sum(counts) AS BIGINT) AS count FROM B WHERE counts IS NOT NULL GROUP BY 1, 2)
SELECT g.site, g.date, g.count, k.name FROM g JOIN bike_counters k ON g.site = k.site
