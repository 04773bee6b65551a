-- Citywide daily bicycle count beside new and cumulative cases.
WITH b0 AS (SELECT DISTINCT id, site, date, counts, status FROM bike_counts
), B AS (
  SELECT id, site, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS reading_start,
         counts, status
  FROM b0
), DB AS (SELECT CAST(reading_start AS DATE) AS date, CAST(sum(counts) AS BIGINT) AS count FROM B WHERE counts IS NOT NULL GROUP BY 1), c0 AS (
  SELECT DISTINCT strptime(date_of_interest, '%m/%d/%Y')::DATE AS date, case_count, hospitalized_count, death_count,
         bx_case_count, bk_case_count, mn_case_count, qn_case_count, si_case_count
  FROM case_counts
), LC AS (SELECT * FROM c0 WHERE date IN (SELECT date FROM c0 GROUP BY date HAVING count(*) = 1)), cc AS (
  SELECT date, case_count, CAST(sum(case_count) OVER (ORDER BY date) AS BIGINT) AS cum FROM LC
)
SELECT DB.date, DB.count, cc.case_count AS new_cases, cc.cum AS cumulative_cases FROM DB JOIN cc ON DB.date = cc.date
