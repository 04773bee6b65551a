-- Default agency ridership drop and ratio (rounded as Python's round(x, 2)) beside citywide cases.
WITH r AS (
  SELECT strptime(date, '%m/%d/%Y')::DATE AS date, current, baseline
  FROM transit_ridership WHERE agency = 'New York City MTA Rail'
), c AS (SELECT *, strptime(date_of_interest, '%m/%d/%Y')::DATE AS d FROM case_counts
), s AS (
  SELECT d AS date, case_count, sum(case_count) OVER (ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM c
)
SELECT r.date, r.current, r.baseline, r.baseline - r.current AS difference,
       printf('%.2f', r.current::DOUBLE / nullif(r.baseline, 0)::DOUBLE)::DOUBLE AS ratio,
       s.case_count AS new_cases, CAST(s.cum AS BIGINT) AS cumulative_cases
FROM r JOIN s ON r.date = s.date
