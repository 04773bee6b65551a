-- 2019 turnstile days beside the default agency's baseline ridership of the same ISO week and weekday (no year in the key).
WITH t AS (
  SELECT CAST(date AS DATE) AS date, borough,
         CASE WHEN regexp_full_match(entries, '-?[0-9]+') THEN CAST(entries AS BIGINT) END AS e,
         CASE WHEN regexp_full_match(exits, '-?[0-9]+') THEN CAST(exits AS BIGINT) END AS x
  FROM turnstile_counts
  WHERE borough IS NOT NULL AND borough NOT IN ('', 'NULL')
), b AS (
  SELECT date, borough, sum(e) AS entries, sum(x) AS exits
  FROM t GROUP BY date, borough HAVING sum(e) IS NOT NULL AND sum(x) IS NOT NULL
), d AS (
  SELECT date, sum(entries) AS entries, sum(exits) AS exits FROM b GROUP BY date
), r AS (
  SELECT strptime(date, '%m/%d/%Y')::DATE AS rdate, baseline AS ridership
  FROM transit_ridership WHERE agency = 'New York City MTA Rail'
)
SELECT d.date, CAST(d.entries AS BIGINT) AS entries, CAST(d.exits AS BIGINT) AS exits, r.ridership
FROM d JOIN r ON weekofyear(d.date) = weekofyear(r.rdate) AND isodow(d.date) = isodow(r.rdate)
WHERE d.date >= DATE '2019-01-01' AND d.date < DATE '2020-01-01'
