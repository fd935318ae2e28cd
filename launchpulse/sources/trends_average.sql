-- Mean interest per keyword; 0 for no points, NULL when failed.
WITH r AS (
    SELECT * FROM api_responses WHERE source = 'trends'
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
)
SELECT snapshot_ts, request_key AS keyword,
       CASE WHEN ok THEN coalesce(list_avg(list_filter(list_transform(
           coalesce(json_transform(body, '{"points":[{"interest":"INTEGER"}]}').points, []), lambda p: p.interest),
           lambda x: x IS NOT NULL)), 0.0) END AS trends_avg
FROM r
