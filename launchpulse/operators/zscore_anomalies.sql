-- Polls more than 3 sample deviations from their title's mean player count.
WITH h AS (
    SELECT app_id, name, "timestamp", player_count
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
),
s AS (
    SELECT app_id, count(*) AS n, avg(player_count) AS mu, stddev_samp(player_count) AS sd
    FROM h GROUP BY app_id
)
SELECT h.app_id, h.name, h."timestamp", h.player_count,
       (h.player_count - s.mu) / s.sd AS z_score,
       CASE WHEN (h.player_count - s.mu) / s.sd > 0 THEN 'spike' ELSE 'drop' END AS type
FROM h JOIN s USING (app_id)
WHERE s.n >= 3 AND s.sd > 0 AND abs((h.player_count - s.mu) / s.sd) > 3.0
