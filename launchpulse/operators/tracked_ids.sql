-- Distinct catalog ids.
SELECT DISTINCT app_id FROM game_catalog WHERE app_id IS NOT NULL
