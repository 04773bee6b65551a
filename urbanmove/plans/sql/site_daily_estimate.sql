-- Observed count per site and day, scaled up to a full day by what the site usually counts.
WITH b0 AS (SELECT DISTINCT id, site, date, counts, status FROM bike_counts
), B AS (
  SELECT id, site, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS reading_start,
         counts, status
  FROM b0
), i AS (
  SELECT site, reading_start::DATE AS date, isodow(reading_start) >= 6 AS weekend, hour(reading_start) AS hour, avg(counts) AS v
  FROM B WHERE counts IS NOT NULL GROUP BY site, reading_start
), u AS (SELECT site, weekend, hour, avg(v) AS usual FROM i GROUP BY ALL
), f AS (SELECT site, weekend, 4 * sum(usual) AS whole FROM u GROUP BY ALL)
SELECT i.site, i.date, count(*) AS intervals, sum(v) AS observed, sum(v) * any_value(whole) / nullif(sum(usual), 0) AS estimate
FROM i JOIN u ON i.site IS NOT DISTINCT FROM u.site AND i.weekend = u.weekend AND i.hour = u.hour
JOIN f ON i.site IS NOT DISTINCT FROM f.site AND i.weekend = f.weekend
GROUP BY i.site, i.date
