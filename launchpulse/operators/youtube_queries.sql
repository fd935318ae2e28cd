-- Default video search per distinct title.
SELECT name, '"' || name || '" official trailer OR gameplay' AS youtube_query
FROM (SELECT DISTINCT name FROM snapshot_history WHERE name IS NOT NULL)
