-- Health of the latest collection.
WITH h AS (
    SELECT app_id, name, player_count, seq, strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M') AS k
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
),
l AS (SELECT * FROM h WHERE k = (SELECT max(k) FROM h))
SELECT max(k) AS snapshot_key, count(*) AS games, coalesce(sum(player_count), 0)::BIGINT AS total_players,
       avg(player_count) AS mean_players,
       arg_max(app_id, (player_count, -app_id, seq)) FILTER (WHERE player_count IS NOT NULL) AS top_app_id,
       arg_max_null(name, (player_count, -app_id, seq)) FILTER (WHERE player_count IS NOT NULL) AS top_name,
       max(player_count) AS top_players
FROM l
