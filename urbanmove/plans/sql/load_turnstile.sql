-- Distinct readable turnstile rows, typed, markers as nulls.
SELECT DISTINCT_ROWS.* FROM (
  SELECT CAST(date AS DATE) AS date, station_id, station_name,
         CASE WHEN borough IN ('', 'NULL') THEN NULL ELSE borough END AS borough,
         CASE WHEN regexp_full_match(entries, '-?[0-9]+') THEN CAST(entries AS BIGINT) END AS entries,
         CASE WHEN regexp_full_match(exits, '-?[0-9]+') THEN CAST(exits AS BIGINT) END AS exits
  FROM (SELECT DISTINCT * FROM turnstile_counts) t
  WHERE (regexp_full_match(entries, '-?[0-9]+') OR entries IS NULL OR entries IN ('', 'NULL')) AND (regexp_full_match(exits, '-?[0-9]+') OR exits IS NULL OR exits IN ('', 'NULL'))
) AS DISTINCT_ROWS
