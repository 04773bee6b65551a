-- Mean daily citywide entries and exits per month over the days present.
WITH t AS (
  SELECT CAST(date AS DATE) AS date, borough,
         CASE WHEN regexp_full_match(entries, '-?[0-9]+') THEN CAST(entries AS BIGINT) END AS e,
         CASE WHEN regexp_full_match(exits, '-?[0-9]+') THEN CAST(exits AS BIGINT) END AS x
  FROM turnstile_counts
  WHERE borough IS NOT NULL AND borough NOT IN ('', 'NULL')
), b AS (
  SELECT date, borough, sum(e) AS entries, sum(x) AS exits
  FROM t GROUP BY date, borough HAVING sum(e) IS NOT NULL AND sum(x) IS NOT NULL
), d AS (SELECT date, sum(entries) AS entries, sum(exits) AS exits FROM b GROUP BY date)
SELECT strftime(date, '%Y-%m') AS month,
       printf('%.2f', sum(entries)::DOUBLE / count(*))::DOUBLE AS avg_entries,
       printf('%.2f', sum(exits)::DOUBLE / count(*))::DOUBLE AS avg_exits
FROM d GROUP BY 1
