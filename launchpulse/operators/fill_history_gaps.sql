-- Gaps of each metric that lie between two known values of the title at most 48 hours apart, on the line between them.
WITH h AS (
    SELECT DISTINCT app_id, "timestamp", seq,
           CAST(nullif(player_count, 0) AS DOUBLE) AS player_count,
           CAST(twitch_viewer_count AS DOUBLE) AS twitch_viewer_count,
           CASE WHEN isnan(google_trends_avg) THEN NULL ELSE google_trends_avg END AS google_trends_avg,
           CAST(reddit_subscribers AS DOUBLE) AS reddit_subscribers,
           CAST(reddit_active_users AS DOUBLE) AS reddit_active_users,
           CAST(reddit_recent_posts AS DOUBLE) AS reddit_recent_posts,
           CAST(twitter_recent_count AS DOUBLE) AS twitter_recent_count
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
),
long AS (
    SELECT app_id, "timestamp", seq, metric, v, CASE WHEN v IS NOT NULL THEN epoch_us("timestamp") END AS t
    FROM h UNPIVOT INCLUDE NULLS (v FOR metric IN (player_count, twitch_viewer_count, google_trends_avg, reddit_subscribers,
                                                   reddit_active_users, reddit_recent_posts, twitter_recent_count))
),
n AS (
    SELECT *, last_value(t IGNORE NULLS) OVER before AS ta, last_value(v IGNORE NULLS) OVER before AS va,
           first_value(t IGNORE NULLS) OVER after AS tb, first_value(v IGNORE NULLS) OVER after AS vb
    FROM long
    WINDOW before AS (PARTITION BY app_id, metric ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           after AS (PARTITION BY app_id, metric ORDER BY "timestamp", seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT app_id, "timestamp", seq, metric,
       CASE WHEN ta = tb THEN (va + vb) / 2 ELSE va + (vb - va) * (epoch_us("timestamp") - ta) / (tb - ta) END AS value
FROM n
WHERE v IS NULL AND tb - ta <= 172800000000
