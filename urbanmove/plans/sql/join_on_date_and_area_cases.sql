-- Borough turnstile totals beside the borough's cases.
WITH t0 AS (
  SELECT CAST(date AS DATE) AS date, borough,
         CASE WHEN regexp_full_match(entries, '-?[0-9]+') THEN CAST(entries AS BIGINT) END AS e,
         CASE WHEN regexp_full_match(exits, '-?[0-9]+') THEN CAST(exits AS BIGINT) END AS x
  FROM turnstile_counts
  WHERE borough IS NOT NULL AND borough NOT IN ('', 'NULL')
), TB AS (
  SELECT date, borough, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits
  FROM t0 GROUP BY date, borough HAVING sum(e) IS NOT NULL AND sum(x) IS NOT NULL
), TD AS (SELECT date, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits FROM TB GROUP BY date), c AS (SELECT *, strptime(date_of_interest, '%m/%d/%Y')::DATE AS d FROM case_counts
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
SELECT TB.date, TB.borough, TB.entries, TB.exits, CAST(a.n AS BIGINT) AS new_cases, CAST(a.cum AS BIGINT) AS cumulative_cases
FROM TB JOIN areas a ON TB.date = a.date AND TB.borough = a.area WHERE TB.borough IN ('Bx', 'Bk', 'M', 'Q', 'SI')
