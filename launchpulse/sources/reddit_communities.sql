-- Subscribers and active users per community; NULL when failed.
WITH r AS (
    SELECT * FROM api_responses WHERE source = 'reddit'
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
)
SELECT snapshot_ts, request_key AS subreddit,
       CASE WHEN ok THEN TRY_CAST(body ->> '$.subscribers' AS BIGINT) END AS subscribers,
       CASE WHEN ok THEN TRY_CAST(body ->> '$.accounts_active' AS BIGINT) END AS active_users
FROM r
