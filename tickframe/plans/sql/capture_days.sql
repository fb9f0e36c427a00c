-- uses: dated_dumps
SELECT dataset, market, folder, file_id, file_date, file_date < first_date AS too_early,
       dataset = 'futures' AND NOT has_metadata AS no_metadata
FROM dated_dumps
JOIN (VALUES ('futures', 'futures', DATE '2016-05-01'), ('options', 'options', DATE '2017-01-01'),
             ('bonds', 'options', DATE '2017-01-01')) rules(dataset, market, first_date)
USING (market)
WHERE file_date IS NOT NULL
