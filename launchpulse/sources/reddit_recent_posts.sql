-- Posts of the last week before each collection, capped at 250; NULL when the listing failed.
WITH r AS (
    SELECT * FROM api_responses WHERE source = 'reddit'
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
)
SELECT snapshot_ts, request_key AS subreddit,
       CASE WHEN ok AND coalesce(TRY_CAST(body ->> '$.posts_ok' AS BOOLEAN), true)
            THEN least(len(list_filter(
                coalesce(json_transform(body, '{"posts":[{"created_utc":"DOUBLE"}]}').posts, []),
                lambda p: p.created_utc >= epoch(snapshot_ts) - 604800)), 250)::BIGINT END AS recent_posts
FROM r
