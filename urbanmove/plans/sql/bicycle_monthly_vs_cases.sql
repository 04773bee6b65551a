-- Monthly means of the aligned daily counts and of daily new cases, each over its own days.
WITH s AS (
  SELECT strptime(substr(c.date, 1, 10), '%m/%d/%Y')::DATE AS date, c.site, sum(c.counts) AS count
  FROM bike_counts c
  WHERE c.counts IS NOT NULL AND substr(c.date, 7, 4) IN ('2019', '2020')
  GROUP BY 1, 2
), d AS (
  SELECT s.date, sum(s.count) AS count FROM s JOIN bike_counters k ON s.site = k.site GROUP BY s.date
), y AS (
  SELECT a.date, a.count, b.count AS baseline_count
  FROM d a JOIN d b ON weekofyear(a.date) = weekofyear(b.date) AND isodow(a.date) = isodow(b.date)
  WHERE year(a.date) = 2020 AND year(b.date) = 2019
), bm AS (
  SELECT strftime(date, '%Y-%m') AS month,
         printf('%.2f', sum(count)::DOUBLE / count(*))::DOUBLE AS avg_count,
         printf('%.2f', sum(baseline_count)::DOUBLE / count(*))::DOUBLE AS avg_baseline_count
  FROM y GROUP BY 1
), cm AS (
  SELECT strftime(strptime(date_of_interest, '%m/%d/%Y'), '%Y-%m') AS month,
         printf('%.2f', sum(case_count)::DOUBLE / count(*))::DOUBLE AS avg_cases
  FROM case_counts GROUP BY 1
)
SELECT bm.month, avg_count, avg_baseline_count, avg_cases FROM bm JOIN cm ON bm.month = cm.month
