-- Video figures before release and growth of interest in the last week before it.
WITH h AS (
    SELECT app_id, "timestamp" AS ts, seq, youtube_total_views AS views,
           CASE WHEN isnan(youtube_avg_likes) THEN NULL ELSE youtube_avg_likes END AS likes,
           CASE WHEN isnan(google_trends_avg) THEN NULL ELSE google_trends_avg END AS trends,
           reddit_recent_posts AS posts, reddit_subscribers AS subs, twitter_recent_count AS tweets,
           try_strptime(trim(release_date),
                        ['%b %d, %Y', '%d %b, %Y', '%B %d, %Y', '%b %Y', '%B %Y', '%Y-%m-%d']) AS rel
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
),
r AS (SELECT app_id, timezone('UTC', arg_max(rel, (ts, seq)) FILTER (WHERE rel IS NOT NULL)) AS rz FROM h GROUP BY app_id),
j AS (
    SELECT h.*, ts >= rz - INTERVAL 30 DAY AND ts < rz AS pre, ts >= rz - INTERVAL 7 DAY AND ts < rz AS late,
           ts >= rz - INTERVAL 14 DAY AND ts < rz - INTERVAL 7 DAY AS early
    FROM h JOIN r USING (app_id) WHERE rz IS NOT NULL
)
SELECT app_id,
       arg_max(views, (ts, seq)) FILTER (WHERE pre AND views IS NOT NULL) AS youtube_total_views_pre,
       avg(likes) FILTER (WHERE pre) AS youtube_avg_likes_pre,
       avg(trends) FILTER (WHERE late) / nullif(avg(trends) FILTER (WHERE early), 0) AS trends_growth,
       avg(posts) FILTER (WHERE late) / nullif(avg(posts) FILTER (WHERE early), 0) AS reddit_posts_growth,
       avg(subs) FILTER (WHERE late) / nullif(avg(subs) FILTER (WHERE early), 0) AS reddit_subs_growth,
       avg(tweets) FILTER (WHERE late) / nullif(avg(tweets) FILTER (WHERE early), 0) AS twitter_growth
FROM j
GROUP BY app_id
