-- Total and mean views and mean likes of the top five videos per search response.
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
    SELECT snapshot_ts, request_key AS query, d[i].id.videoId AS video_id
    FROM d, range(1, least(len(d), 5) + 1) t(i)
),
v AS (
    SELECT snapshot_ts, request_key,
           json_transform(body, '{"items":[{"statistics":{"viewCount":"VARCHAR","likeCount":"VARCHAR"}}]}').items AS it
    FROM api_responses WHERE source = 'youtube_videos' AND ok
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
),
st AS (
    SELECT hits.snapshot_ts, hits.query,
           count(*) AS m,
           sum(coalesce(TRY_CAST(v.it[1].statistics.viewCount AS BIGINT), 0)) AS views,
           sum(coalesce(TRY_CAST(v.it[1].statistics.likeCount AS BIGINT), 0)) AS likes
    FROM hits JOIN v ON v.snapshot_ts = hits.snapshot_ts AND v.request_key = hits.video_id
    WHERE len(v.it) > 0
    GROUP BY ALL
)
SELECT d.snapshot_ts, d.request_key AS query, CAST(least(len(d.d), 5) AS INTEGER) AS hit_count,
       coalesce(st.views, 0)::BIGINT AS total_views,
       CASE WHEN coalesce(st.m, 0) > 0 THEN st.views / st.m ELSE 0.0 END AS avg_views,
       CASE WHEN coalesce(st.m, 0) > 0 THEN st.likes / st.m ELSE 0.0 END AS avg_likes
FROM d LEFT JOIN st ON st.snapshot_ts = d.snapshot_ts AND st.query = d.request_key
