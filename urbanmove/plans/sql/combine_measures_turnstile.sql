-- Entries and exits per (date, borough) summed separately, then joined.
WITH t AS (
  SELECT CAST(date AS DATE) AS date, borough,
         CASE WHEN regexp_full_match(entries, '-?[0-9]+') THEN CAST(entries AS BIGINT) END AS e,
         CASE WHEN regexp_full_match(exits, '-?[0-9]+') THEN CAST(exits AS BIGINT) END AS x
  FROM turnstile_counts
  WHERE borough IS NOT NULL AND borough NOT IN ('', 'NULL')
)
SELECT date, borough, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits
FROM t GROUP BY date, borough
HAVING sum(e) IS NOT NULL AND sum(x) IS NOT NULL
