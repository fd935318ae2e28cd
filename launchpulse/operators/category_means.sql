-- Mean player count and rows per category.
SELECT category, avg(player_count) AS mean_value, count(*) AS rows
FROM snapshot_history
WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL AND category IS NOT NULL
GROUP BY category
