-- The case series as (date, area, new, cumulative) rows for six areas.
WITH c AS (SELECT *, strptime(date_of_interest, '%m/%d/%Y')::DATE AS d FROM case_counts
), s AS (
  SELECT d AS date,
         case_count, sum(case_count) OVER w AS cumulative_total,
         bx_case_count, sum(bx_case_count) OVER w AS bx_cum,
         bk_case_count, sum(bk_case_count) OVER w AS bk_cum,
         mn_case_count, sum(mn_case_count) OVER w AS mn_cum,
         qn_case_count, sum(qn_case_count) OVER w AS qn_cum,
         si_case_count, sum(si_case_count) OVER w AS si_cum
  FROM c WINDOW w AS (ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), areas AS (
  SELECT date, 'Total' AS area, case_count AS n, cumulative_total AS cum FROM s
  UNION ALL SELECT date, 'Bx', bx_case_count, bx_cum FROM s
  UNION ALL SELECT date, 'Bk', bk_case_count, bk_cum FROM s
  UNION ALL SELECT date, 'M', mn_case_count, mn_cum FROM s
  UNION ALL SELECT date, 'Q', qn_case_count, qn_cum FROM s
  UNION ALL SELECT date, 'SI', si_case_count, si_cum FROM s
)
SELECT date, area, CAST(n AS BIGINT) AS new_cases, CAST(cum AS BIGINT) AS cumulative_cases FROM areas
