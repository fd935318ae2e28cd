-- All rows sharing the largest minute key.
WITH h AS (
    SELECT app_id, name, category, "timestamp", player_count, seq,
           strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M') AS k
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT app_id, name, category, "timestamp", player_count, seq
FROM h WHERE k = (SELECT max(k) FROM h)
