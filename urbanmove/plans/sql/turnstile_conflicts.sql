-- Station-days delivered in more than one version.
WITH v AS (SELECT station_id, date, count(*) AS copies FROM turnstile_counts GROUP BY ALL)
SELECT station_id, CAST(date AS DATE) AS date, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS rows
FROM (SELECT station_id, date, station_name, borough, entries, exits, count(*) AS copies FROM turnstile_counts GROUP BY ALL)
GROUP BY station_id, date HAVING count(*) >= 2
