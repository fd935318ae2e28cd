-- Daily trend slope, weekly seasonality and spread of daily means per title with 7+ rows.
WITH b AS (
    SELECT app_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS bin,
           avg(player_count) AS m, count(*) AS n
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
),
s AS (
    SELECT app_id, sum(n) AS raw_rows, min(bin) AS f, max(bin) AS l,
           arg_min_null(m, bin) AS fm, arg_max_null(m, bin) AS lm,
           avg(m) AS mean, stddev_samp(m) AS sd
    FROM b GROUP BY app_id
),
wd AS (SELECT app_id, dayofweek(bin) AS d, avg(m) AS wm FROM b WHERE m IS NOT NULL GROUP BY ALL),
st AS (
    SELECT app_id, CASE WHEN avg(wm) = 0 THEN NULL ELSE stddev_samp(wm) / avg(wm) END AS strength
    FROM wd GROUP BY app_id
),
nm AS (
    SELECT app_id, arg_min_null(name, ("timestamp", seq)) AS name
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY app_id
)
SELECT s.app_id, nm.name,
       CASE WHEN fm IS NULL OR lm IS NULL THEN NULL WHEN l = f THEN 0.0 ELSE (lm - fm) / (l - f) END
           AS trend_slope,
       CASE WHEN (l - f) + 1 >= 14 THEN st.strength ELSE 0.0 END AS seasonal_strength,
       mean AS average_player_count,
       sd AS std_dev,
       CASE WHEN mean > 0 THEN sd / mean ELSE 0.0 END AS coefficient_of_variation
FROM s LEFT JOIN st USING (app_id) LEFT JOIN nm USING (app_id)
WHERE raw_rows >= 7
