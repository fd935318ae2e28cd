-- Comma-joined genre descriptions of each store details entry.
WITH r AS (
    SELECT * FROM api_responses WHERE source = 'steam_details' AND ok
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
),
e AS (
    SELECT snapshot_ts, request_key, json_extract(body, '$."' || request_key || '"') AS e FROM r
)
SELECT snapshot_ts, request_key,
       array_to_string(list_transform(json_transform(e -> '$.data.genres', '[{"description":"VARCHAR"}]'),
                                      lambda g: coalesce(g.description, '')), ',') AS genres
FROM e
WHERE e IS NOT NULL AND json_type(e -> '$.data') = 'OBJECT'
  AND coalesce(TRY_CAST(e ->> '$.success' AS BOOLEAN), true)
