-- Citywide entries and exits per day over the kept (date, borough) groups.
WITH t AS (
  SELECT CAST(date AS DATE) AS date, borough,
         CASE WHEN regexp_full_match(entries, '-?[0-9]+') THEN CAST(entries AS BIGINT) END AS e,
         CASE WHEN regexp_full_match(exits, '-?[0-9]+') THEN CAST(exits AS BIGINT) END AS x
  FROM turnstile_counts
  WHERE borough IS NOT NULL AND borough NOT IN ('', 'NULL')
), b AS (
  SELECT date, borough, sum(e) AS entries, sum(x) AS exits
  FROM t GROUP BY date, borough HAVING sum(e) IS NOT NULL AND sum(x) IS NOT NULL
)
SELECT date, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits FROM b GROUP BY date
