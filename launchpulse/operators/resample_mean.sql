-- Daily mean players per title, every day from the first to the last populated one.
WITH b AS (
    SELECT app_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS bin,
           avg(player_count) AS mean_players, count(*) AS rows
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT app_id, CAST(unnest(generate_series(min(bin), max(bin), INTERVAL 1 DAY)) AS DATE) AS bin
    FROM b GROUP BY app_id
)
SELECT grid.app_id, grid.bin, b.mean_players, coalesce(b.rows, 0) AS rows
FROM grid LEFT JOIN b USING (app_id, bin)
