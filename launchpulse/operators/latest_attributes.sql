-- Last known name, parsed release date and critic score per polled title.
SELECT app_id,
       coalesce(arg_max(name, ("timestamp", seq)) FILTER (WHERE name IS NOT NULL),
                'Unknown Game (ID: ' || app_id || ')') AS game_name,
       timezone('UTC', arg_max(rel, ("timestamp", seq)) FILTER (WHERE rel IS NOT NULL)) AS release_date,
       arg_max(metacritic_score, ("timestamp", seq)) FILTER (WHERE metacritic_score IS NOT NULL) AS metacritic_score
FROM (
    SELECT *, try_strptime(trim(release_date),
                           ['%b %d, %Y', '%d %b, %Y', '%B %d, %Y', '%b %Y', '%B %Y', '%Y-%m-%d']) AS rel
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
)
GROUP BY app_id
