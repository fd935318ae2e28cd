-- Rank correlation of each signal's last value in each week before release with the launch peak.
WITH h AS (
    SELECT app_id, "timestamp" AS ts, seq, player_count,
           CASE WHEN isnan(google_trends_avg) THEN NULL ELSE google_trends_avg END AS google_trends_avg,
           CAST(reddit_subscribers AS DOUBLE) AS reddit_subscribers, CAST(reddit_active_users AS DOUBLE) AS reddit_active_users,
           CAST(reddit_recent_posts AS DOUBLE) AS reddit_recent_posts, CAST(twitter_recent_count AS DOUBLE) AS twitter_recent_count,
           CAST(twitch_viewer_count AS DOUBLE) AS twitch_viewer_count, CAST(youtube_total_views AS DOUBLE) AS youtube_total_views,
           try_strptime(trim(release_date),
                        ['%b %d, %Y', '%d %b, %Y', '%B %d, %Y', '%b %Y', '%B %Y', '%Y-%m-%d']) AS rel
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
),
r AS (SELECT app_id, timezone('UTC', arg_max(rel, (ts, seq)) FILTER (WHERE rel IS NOT NULL)) AS rz FROM h GROUP BY app_id),
p AS (
    SELECT app_id, rz, max(player_count) FILTER (WHERE ts >= rz AND ts < rz + INTERVAL 7 DAY) AS peak
    FROM h JOIN r USING (app_id) WHERE rz IS NOT NULL GROUP BY app_id, rz
),
long AS (
    SELECT * FROM (UNPIVOT h ON google_trends_avg, reddit_subscribers, reddit_active_users, reddit_recent_posts,
                           twitter_recent_count, twitch_viewer_count, youtube_total_views INTO NAME signal VALUE v)
),
w AS (
    SELECT signal, weeks_before, app_id, any_value(peak) AS peak, arg_max(v, (ts, seq)) AS v
    FROM long JOIN p USING (app_id), range(13) AS k(weeks_before)
    WHERE peak IS NOT NULL AND ts >= rz - to_days(CAST(7 * (weeks_before + 1) AS INTEGER)) AND ts < rz - to_days(CAST(7 * weeks_before AS INTEGER))
    GROUP BY ALL
),
k AS (
    SELECT signal, weeks_before,
           rank() OVER (PARTITION BY signal, weeks_before ORDER BY v) + (count(*) OVER (PARTITION BY signal, weeks_before, v) - 1) / 2 AS rv,
           rank() OVER (PARTITION BY signal, weeks_before ORDER BY peak) + (count(*) OVER (PARTITION BY signal, weeks_before, peak) - 1) / 2 AS rp
    FROM w
)
SELECT signal, CAST(weeks_before AS INTEGER) AS weeks_before, count(*) AS titles,
       CASE WHEN min(rv) < max(rv) AND min(rp) < max(rp) THEN corr(rv, rp) END AS rank_correlation
FROM k
GROUP BY signal, weeks_before
HAVING count(*) >= 2
