-- One row per conflict-free case date.
WITH c0 AS (
  SELECT DISTINCT strptime(date_of_interest, '%m/%d/%Y')::DATE AS date, case_count, hospitalized_count, death_count,
         bx_case_count, bk_case_count, mn_case_count, qn_case_count, si_case_count
  FROM case_counts
), LC AS (SELECT * FROM c0 WHERE date IN (SELECT date FROM c0 GROUP BY date HAVING count(*) = 1))
SELECT * FROM LC
