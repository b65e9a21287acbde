-- Silver with its time parsed.
SELECT *, {{ingestion_time}} AS exact_time
FROM silver_snapshots
