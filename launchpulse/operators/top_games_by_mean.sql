-- Five titles with the highest mean player count.
SELECT CAST(row_number() OVER (ORDER BY mean_players DESC, app_id) AS INTEGER) AS rank, app_id, mean_players
FROM (
    SELECT app_id, avg(player_count) AS mean_players
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY app_id
    HAVING avg(player_count) IS NOT NULL
)
ORDER BY mean_players DESC, app_id
LIMIT 5
