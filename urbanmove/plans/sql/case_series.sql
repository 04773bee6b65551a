-- The running case totals keyed by the parsed date.
WITH c AS (SELECT *, strptime(date_of_interest, '%m/%d/%Y')::DATE AS d FROM case_counts)
SELECT d AS date,
       case_count,    CAST(sum(case_count)    OVER w AS BIGINT) AS cumulative_total,
       bx_case_count, CAST(sum(bx_case_count) OVER w AS BIGINT) AS bx_cumulative_total,
       bk_case_count, CAST(sum(bk_case_count) OVER w AS BIGINT) AS bk_cumulative_total,
       mn_case_count, CAST(sum(mn_case_count) OVER w AS BIGINT) AS mn_cumulative_total,
       qn_case_count, CAST(sum(qn_case_count) OVER w AS BIGINT) AS qn_cumulative_total,
       si_case_count, CAST(sum(si_case_count) OVER w AS BIGINT) AS si_cumulative_total
FROM c
WINDOW w AS (ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
