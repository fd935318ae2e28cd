-- Reported post total per query; NULL when failed or on errors, else 0.
WITH r AS (
    SELECT * FROM api_responses WHERE source = 'twitter'
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
)
SELECT snapshot_ts, request_key AS query,
       CASE WHEN NOT ok THEN NULL
            WHEN (body ->> '$.meta.total_tweet_count') IS NOT NULL
                THEN TRY_CAST(body ->> '$.meta.total_tweet_count' AS BIGINT)
            WHEN coalesce(json_array_length(body -> '$.errors'), 0) > 0 THEN NULL
            ELSE 0 END AS recent_count
FROM r
