-- One row per interest point of each successful search-interest response.
WITH r AS (
    SELECT * FROM api_responses WHERE source = 'trends' AND ok
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, request_key ORDER BY seq DESC) = 1
),
p AS (
    SELECT snapshot_ts, request_key,
           unnest(json_transform(body, '{"points":[{"date":"DATE","interest":"INTEGER"}]}').points) AS p
    FROM r
)
SELECT snapshot_ts, request_key AS keyword, p.date AS point_date, p.interest AS interest FROM p
