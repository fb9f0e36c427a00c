-- uses: ingest_futures
SELECT * FROM ingest_futures
