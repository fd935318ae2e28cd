-- First search result id per looked-up name.
WITH r AS (
    SELECT * FROM api_responses WHERE source = 'twitch_games'
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
)
SELECT snapshot_ts, request_key AS twitch_name, CASE WHEN ok THEN body ->> '$.data[0].id' END AS twitch_id
FROM r
