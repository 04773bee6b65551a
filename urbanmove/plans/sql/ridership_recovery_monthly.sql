-- Monthly ridership of every agency as a fraction of its baseline.
WITH r0 AS (
  SELECT DISTINCT agency, mode, strptime(date, '%m/%d/%Y')::DATE AS date, current, baseline FROM transit_ridership
), LR AS (SELECT * FROM r0 WHERE (agency, date) IN (SELECT (agency, date) FROM r0 GROUP BY agency, date HAVING count(*) = 1)), g AS (
  SELECT agency, strftime(date, '%Y-%m') AS month, count_if(current IS NOT NULL) AS days,
         CAST(sum(CASE WHEN current IS NOT NULL THEN current END) AS BIGINT) AS current_sum,
         CAST(sum(CASE WHEN current IS NOT NULL THEN baseline END) AS BIGINT) AS baseline_sum
  FROM LR GROUP BY 1, 2
)
SELECT *, CASE WHEN days > 0 THEN current_sum::DOUBLE / nullif(baseline_sum, 0) END AS ratio FROM g
