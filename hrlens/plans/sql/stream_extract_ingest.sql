-- Incremental ingestion appends exactly the cleaned, typed lines of the .csv files.
SELECT * FROM @report(ingest_staff_extract)
