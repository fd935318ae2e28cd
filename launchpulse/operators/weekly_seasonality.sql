-- Std of weekday averages of daily means over their mean; 0 under a 14-day span.
WITH b AS (
    SELECT app_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS bin,
           avg(player_count) AS m, count(*) AS n
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY ALL
),
s AS (SELECT app_id, sum(n) AS raw_rows, min(bin) AS f, max(bin) AS l FROM b GROUP BY app_id),
wd AS (SELECT app_id, dayofweek(bin) AS d, avg(m) AS wm FROM b WHERE m IS NOT NULL GROUP BY ALL),
st AS (
    SELECT app_id, CASE WHEN avg(wm) = 0 THEN NULL ELSE stddev_samp(wm) / avg(wm) END AS strength
    FROM wd GROUP BY app_id
)
SELECT s.app_id,
       CASE WHEN (s.l - s.f) + 1 >= 14 THEN st.strength ELSE 0.0 END AS seasonal_strength
FROM s LEFT JOIN st USING (app_id)
WHERE s.raw_rows >= 7
