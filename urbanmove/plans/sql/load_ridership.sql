-- One row per conflict-free agency and date.
WITH r0 AS (
  SELECT DISTINCT agency, mode, strptime(date, '%m/%d/%Y')::DATE AS date, current, baseline FROM transit_ridership
), LR AS (SELECT * FROM r0 WHERE (agency, date) IN (SELECT (agency, date) FROM r0 GROUP BY agency, date HAVING count(*) = 1))
SELECT * FROM LR
