-- First five video ids of each successful search response.
WITH r AS (
    SELECT * FROM api_responses WHERE source = 'youtube_search' AND ok
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
),
d AS (
    SELECT snapshot_ts, request_key,
           coalesce(json_transform(body, '{"items":[{"id":{"videoId":"VARCHAR"}}]}').items, []) AS d
    FROM r
)
SELECT snapshot_ts, request_key AS query, CAST(i AS INTEGER) AS pos, d[i].id.videoId AS video_id
FROM d, range(1, least(len(d), 5) + 1) t(i)
