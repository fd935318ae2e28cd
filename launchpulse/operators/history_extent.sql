-- Rows, titles and time range of the valid history.
SELECT count(*) AS rows, count(DISTINCT app_id) AS games, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM snapshot_history
WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
