-- Daily count per site of 2019 and 2020 readings, joined to every counter listing of the site.
WITH s AS (
  SELECT strptime(substr(c.date, 1, 10), '%m/%d/%Y')::DATE AS date, c.site, sum(c.counts) AS count
  FROM bike_counts c
  WHERE c.counts IS NOT NULL AND substr(c.date, 7, 4) IN ('2019', '2020')
  GROUP BY 1, 2
)
SELECT s.date, s.site, k.name, CAST(s.count AS BIGINT) AS count FROM s JOIN bike_counters k ON s.site = k.site
