-- Turnstile measure text beside the numbers read from it.
SELECT entries AS entries_text, CASE WHEN regexp_full_match(entries, '-?[0-9]+') THEN TRY_CAST(entries AS BIGINT) END AS entries,
exits AS exits_text, CASE WHEN regexp_full_match(exits, '-?[0-9]+') THEN TRY_CAST(exits AS BIGINT) END AS exits FROM turnstile_counts
