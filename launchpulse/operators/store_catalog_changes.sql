-- Apps added, removed or renamed between consecutive complete app lists.
WITH answers AS (
    SELECT snapshot_ts, request_key, seq,
           CASE WHEN ok AND json_type(body, '$.applist.apps') = 'ARRAY' THEN body END AS body
    FROM store_app_lists
),
pages AS (
    SELECT snapshot_ts, request_key, arg_max(body, seq) FILTER (WHERE body IS NOT NULL) AS body FROM answers GROUP BY ALL
),
lists AS (
    SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS n
    FROM (SELECT snapshot_ts FROM pages GROUP BY snapshot_ts HAVING bool_and(body IS NOT NULL))
),
apps AS (
    SELECT n, snapshot_ts, unnest(from_json(json_extract(body, '$.applist.apps'), '[{"appid": "BIGINT", "name": "VARCHAR"}]')) AS app
    FROM pages JOIN lists USING (snapshot_ts)
),
named AS (
    SELECT n, app.appid AS app_id, min(nullif(app.name, '')) AS name FROM apps WHERE app.appid IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT coalesce(a.n, b.n + 1) AS n, coalesce(a.app_id, b.app_id) AS app_id, a.name, b.name AS previous_name,
           CASE WHEN b.app_id IS NULL THEN 'added' WHEN a.app_id IS NULL THEN 'removed'
                WHEN a.name IS DISTINCT FROM b.name THEN 'renamed' END AS change
    FROM named a FULL JOIN named b ON a.app_id = b.app_id AND a.n = b.n + 1
)
SELECT snapshot_ts, app_id, change, name, previous_name, app_id IN (SELECT app_id FROM game_catalog) AS tracked
FROM pairs JOIN lists USING (n)
WHERE change IS NOT NULL AND n > 1
