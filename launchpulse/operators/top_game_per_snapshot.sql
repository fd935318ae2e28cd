-- Most played title per minute key (ties to the lower id, then the larger seq).
SELECT strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M') AS snapshot_key,
       arg_max_null(app_id, (player_count, -app_id, seq)) AS top_app_id,
       arg_max_null(name, (player_count, -app_id, seq)) AS top_name,
       max(player_count) AS top_players
FROM snapshot_history
WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1
