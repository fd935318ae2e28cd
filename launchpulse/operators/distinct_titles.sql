-- Distinct non-empty titles.
SELECT DISTINCT name FROM snapshot_history WHERE name IS NOT NULL AND name <> ''
