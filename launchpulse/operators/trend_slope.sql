-- Last daily mean minus first daily mean, per day between them, for titles with 7+ rows.
WITH b AS (
    SELECT app_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS bin,
           avg(player_count) AS m, count(*) AS n
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
),
s AS (
    SELECT app_id, sum(n) AS raw_rows, min(bin) AS f, max(bin) AS l,
           arg_min_null(m, bin) AS fm, arg_max_null(m, bin) AS lm
    FROM b GROUP BY app_id
)
SELECT app_id,
       CASE WHEN fm IS NULL OR lm IS NULL THEN NULL
            WHEN l = f THEN 0.0
            ELSE (lm - fm) / (l - f) END AS trend_slope
FROM s WHERE raw_rows >= 7
