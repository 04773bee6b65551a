-- Every agency's drop against its baseline and the ratio.
SELECT agency, strptime(date, '%m/%d/%Y')::DATE AS date, baseline - current AS difference,
current::DOUBLE / nullif(baseline, 0)::DOUBLE AS ratio FROM transit_ridership
