-- Per 12-hour window: rows landed within 24 hours of its end, titles, players and top title.
WITH r AS (
    SELECT app_id, player_count,
           time_bucket(INTERVAL 12 HOUR, "timestamp" AT TIME ZONE 'UTC') AS ws, landed_at AT TIME ZONE 'UTC' AS la
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 12 HOUR) AS window_end,
       count(*) AS rows, count(DISTINCT app_id) AS games, sum(player_count)::BIGINT AS total_players,
       arg_max(app_id, (player_count, -app_id)) AS top_app_id, max(player_count) AS top_players
FROM r
WHERE la < ws + INTERVAL 36 HOUR
GROUP BY ws
