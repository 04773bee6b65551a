-- Mean daily citywide bicycle count per month.
WITH s AS (
  SELECT strptime(substr(c.date, 1, 10), '%m/%d/%Y')::DATE AS date, c.site, sum(c.counts) AS count
  FROM bike_counts c WHERE c.counts IS NOT NULL AND substr(c.date, 7, 4) IN ('2019', '2020') GROUP BY 1, 2
), bs AS (SELECT s.date, s.site, k.name, s.count FROM s JOIN bike_counters k ON s.site = k.site), d AS (SELECT date, sum(count) AS count FROM bs GROUP BY date)
SELECT strftime(date, '%Y-%m') AS month, count(*) AS days, printf('%.2f', sum(count)::DOUBLE / count(*))::DOUBLE AS avg_count FROM d GROUP BY 1
