-- View and like counts of the search hits that have a statistics record.
WITH s AS (
    SELECT * FROM api_responses WHERE source = 'youtube_search' AND ok
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
),
d AS (
    SELECT snapshot_ts, request_key,
           coalesce(json_transform(body, '{"items":[{"id":{"videoId":"VARCHAR"}}]}').items, []) AS d
    FROM s
),
hits AS (
    SELECT snapshot_ts, request_key AS query, CAST(i AS INTEGER) AS pos, d[i].id.videoId AS video_id
    FROM d, range(1, least(len(d), 5) + 1) t(i)
),
v AS (
    SELECT snapshot_ts, request_key,
           json_transform(body, '{"items":[{"statistics":{"viewCount":"VARCHAR","likeCount":"VARCHAR"}}]}').items AS it
    FROM api_responses WHERE source = 'youtube_videos' AND ok
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
)
SELECT hits.snapshot_ts, hits.query, hits.pos, hits.video_id,
       TRY_CAST(v.it[1].statistics.viewCount AS BIGINT) AS view_count,
       TRY_CAST(v.it[1].statistics.likeCount AS BIGINT) AS like_count
FROM hits JOIN v ON v.snapshot_ts = hits.snapshot_ts AND v.request_key = hits.video_id
WHERE len(v.it) > 0
