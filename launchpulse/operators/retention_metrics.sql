-- Positional first and latest count, peak, and retention percentages per title.
WITH g AS (
    SELECT app_id,
           arg_min_null(name, ("timestamp", seq)) AS name,
           arg_min_null(player_count, ("timestamp", seq)) AS first_player_count,
           arg_max_null(player_count, ("timestamp", seq)) AS latest_player_count,
           max(player_count) AS peak_player_count,
           count(*) AS data_points
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY app_id
    HAVING count(*) >= 2
)
SELECT app_id, name, first_player_count, latest_player_count, peak_player_count,
       CASE WHEN first_player_count > 0 THEN latest_player_count::DOUBLE / first_player_count * 100 ELSE 0.0 END
           AS retention_percentage,
       CASE WHEN first_player_count > 0 THEN latest_player_count::DOUBLE / peak_player_count * 100 ELSE 0.0 END
           AS peak_retention_percentage,
       data_points
FROM g
