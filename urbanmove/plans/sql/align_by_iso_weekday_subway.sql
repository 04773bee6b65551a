-- 2020 subway days beside every aligned 2019 day, with both dates.
WITH t0 AS (
  SELECT CAST(date AS DATE) AS date, borough,
         CASE WHEN regexp_full_match(entries, '-?[0-9]+') THEN CAST(entries AS BIGINT) END AS e,
         CASE WHEN regexp_full_match(exits, '-?[0-9]+') THEN CAST(exits AS BIGINT) END AS x
  FROM turnstile_counts
  WHERE borough IS NOT NULL AND borough NOT IN ('', 'NULL')
), TB AS (
  SELECT date, borough, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits
  FROM t0 GROUP BY date, borough HAVING sum(e) IS NOT NULL AND sum(x) IS NOT NULL
), TD AS (SELECT date, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits FROM TB GROUP BY date)
SELECT a.date, a.entries, b.date AS base_date, b.entries AS baseline_entries FROM TD a JOIN TD b
ON weekofyear(a.date) = weekofyear(b.date) AND isodow(a.date) = isodow(b.date) WHERE year(a.date) = 2020 AND year(b.date) = 2019
