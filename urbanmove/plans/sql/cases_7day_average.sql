-- Seven-day trailing mean of new cases per area over loaded dates.
WITH c0 AS (
  SELECT DISTINCT strptime(date_of_interest, '%m/%d/%Y')::DATE AS date, case_count, hospitalized_count, death_count,
         bx_case_count, bk_case_count, mn_case_count, qn_case_count, si_case_count
  FROM case_counts
), LC AS (SELECT * FROM c0 WHERE date IN (SELECT date FROM c0 GROUP BY date HAVING count(*) = 1)), A AS (
  SELECT date, 'Total' AS area, case_count AS new_cases FROM LC
  UNION ALL SELECT date, 'Bx', bx_case_count FROM LC
  UNION ALL SELECT date, 'Bk', bk_case_count FROM LC
  UNION ALL SELECT date, 'M', mn_case_count FROM LC
  UNION ALL SELECT date, 'Q', qn_case_count FROM LC
  UNION ALL SELECT date, 'SI', si_case_count FROM LC
)
SELECT date, area, new_cases, count(*) OVER w AS days_in_window, avg(new_cases) OVER w AS avg_7day
FROM A WINDOW w AS (PARTITION BY area ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
