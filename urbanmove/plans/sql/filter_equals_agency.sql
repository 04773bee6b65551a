-- Ridership rows of the default agency.
SELECT * FROM transit_ridership WHERE agency = 'New York City MTA Rail'
