-- Polls of the five titles with the highest mean, labelled by their earliest name.
WITH h AS (
    SELECT app_id, name, "timestamp", player_count, seq
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
),
top AS (
    SELECT app_id FROM h GROUP BY app_id HAVING avg(player_count) IS NOT NULL
    ORDER BY avg(player_count) DESC, app_id LIMIT 5
),
lab AS (
    SELECT app_id, arg_min_null(name, ("timestamp", seq)) AS label
    FROM h WHERE app_id IN (SELECT app_id FROM top)
    GROUP BY app_id HAVING count(*) >= 2
)
SELECT h.app_id, lab.label, h."timestamp", h.player_count, h.seq
FROM h JOIN lab USING (app_id)
