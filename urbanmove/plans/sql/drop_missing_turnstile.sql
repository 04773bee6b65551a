-- Turnstile rows with borough, entries and exits all present.
SELECT * FROM turnstile_counts WHERE borough IS NOT NULL AND borough NOT IN ('', 'NULL') AND entries IS NOT NULL AND entries NOT IN ('', 'NULL') AND exits IS NOT NULL AND exits NOT IN ('', 'NULL')
