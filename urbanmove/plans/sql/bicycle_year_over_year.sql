-- Citywide daily count of 2020 beside the 2019 day with the same ISO week and weekday.
WITH s AS (
  SELECT strptime(substr(c.date, 1, 10), '%m/%d/%Y')::DATE AS date, c.site, sum(c.counts) AS count
  FROM bike_counts c
  WHERE c.counts IS NOT NULL AND substr(c.date, 7, 4) IN ('2019', '2020')
  GROUP BY 1, 2
), d AS (
  SELECT s.date, sum(s.count) AS count FROM s JOIN bike_counters k ON s.site = k.site GROUP BY s.date
)
SELECT a.date, CAST(a.count AS BIGINT) AS count, CAST(b.count AS BIGINT) AS baseline_count
FROM d a JOIN d b ON weekofyear(a.date) = weekofyear(b.date) AND isodow(a.date) = isodow(b.date)
WHERE year(a.date) = 2020 AND year(b.date) = 2019
