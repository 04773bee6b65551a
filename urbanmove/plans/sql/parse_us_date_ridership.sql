-- Ridership date text beside the parsed date.
SELECT date AS date_text, strptime(date, '%m/%d/%Y')::DATE AS date FROM transit_ridership
