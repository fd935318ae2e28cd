-- First catalog category of each polled id, else uncategorized.
WITH ids AS (SELECT DISTINCT app_id FROM snapshot_history WHERE app_id IS NOT NULL),
first_cat AS (SELECT app_id, arg_min(category, category_rank) AS category FROM game_catalog GROUP BY app_id)
SELECT ids.app_id, coalesce(first_cat.category, 'uncategorized') AS category
FROM ids LEFT JOIN first_cat USING (app_id)
