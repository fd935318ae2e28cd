-- Rows from 2025-03-01 to midnight 2025-06-30 in the trending and declining categories.
SELECT app_id, category, "timestamp", player_count, seq
FROM snapshot_history
WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND "timestamp" >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND "timestamp" <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
  AND category IN ('trending', 'declining')
