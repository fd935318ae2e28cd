-- Rows per category in the latest collection.
WITH h AS (
    SELECT category, strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M') AS k
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT category, count(*) AS rows FROM h
WHERE k = (SELECT max(k) FROM h) AND category IS NOT NULL
GROUP BY category
