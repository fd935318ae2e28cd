-- Minute collection key of every row.
SELECT seq, "timestamp", strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M') AS snapshot_key
FROM snapshot_history
