-- Viewers over the first 100 streams; 0 without streams, NULL when failed.
WITH r AS (
    SELECT * FROM api_responses WHERE source = 'twitch_streams'
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
)
SELECT snapshot_ts, request_key AS twitch_id,
       CASE WHEN ok THEN coalesce(list_sum(list_transform(
           coalesce(json_transform(body, '{"data":[{"viewer_count":"BIGINT"}]}').data, [])[1:100],
           lambda s: coalesce(s.viewer_count, 0))), 0)::BIGINT END AS viewers
FROM r
