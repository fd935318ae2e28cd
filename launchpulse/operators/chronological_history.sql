-- Rows with an id in (time NULLs last, seq) order, numbered from 1.
SELECT row_number() OVER (ORDER BY "timestamp" ASC NULLS LAST, seq ASC NULLS LAST) AS pos,
       app_id, "timestamp", player_count, seq
FROM snapshot_history
WHERE app_id IS NOT NULL
