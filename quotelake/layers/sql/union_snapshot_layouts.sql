SELECT * FROM silver_snapshots
UNION ALL BY NAME
SELECT * FROM legacy_snapshots
