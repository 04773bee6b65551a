-- Rows of the default agency (exact text), date parsed.
SELECT strptime(date, '%m/%d/%Y')::DATE AS date, current, baseline
FROM transit_ridership WHERE agency = 'New York City MTA Rail'
