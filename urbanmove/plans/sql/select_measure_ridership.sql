-- Default agency baseline ridership under a common name.
SELECT strptime(date, '%m/%d/%Y')::DATE AS date, baseline AS ridership FROM transit_ridership WHERE agency = 'New York City MTA Rail'
