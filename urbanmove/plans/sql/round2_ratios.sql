-- Every agency's ratio and its two-decimal rounding.
SELECT agency, strptime(date, '%m/%d/%Y')::DATE AS date, current::DOUBLE / nullif(baseline, 0)::DOUBLE AS ratio,
printf('%.2f', current::DOUBLE / nullif(baseline, 0)::DOUBLE)::DOUBLE AS ratio_2dp FROM transit_ridership
