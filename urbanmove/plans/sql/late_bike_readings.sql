-- Readings older than the latest earlier-delivered reading of their site.
WITH b0 AS (SELECT DISTINCT id, site, date, counts, status FROM bike_counts
), B AS (
  SELECT id, site, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS reading_start,
         counts, status
  FROM b0
), m AS (
  SELECT *, max(reading_start) OVER (PARTITION BY site ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM B
)
SELECT id, site, reading_start, latest_before, CAST(date_diff('minute', reading_start, latest_before) AS BIGINT) AS delay_minutes
FROM m WHERE reading_start < latest_before
