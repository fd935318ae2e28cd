-- Default post search per distinct title.
SELECT name,
       CASE WHEN length(regexp_replace(name, '[^\p{L}\p{N}_]', '', 'g')) > 0
            THEN '"' || name || '" OR #' || regexp_replace(name, '[^\p{L}\p{N}_]', '', 'g')
            ELSE '"' || name || '"' END AS twitter_query
FROM (SELECT DISTINCT name FROM snapshot_history WHERE name IS NOT NULL)
