-- Launch features per dated title, straight from the raw history rows.
WITH h AS (
    SELECT app_id, name, "timestamp" AS ts, seq, metacritic_score,
           google_trends_avg, reddit_recent_posts, twitter_recent_count,
           reddit_subscribers, reddit_active_users, player_count, twitch_viewer_count,
           try_strptime(trim(release_date),
                        ['%b %d, %Y', '%d %b, %Y', '%B %d, %Y', '%b %Y', '%B %Y', '%Y-%m-%d']) AS rel
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL
),
r AS (
    SELECT app_id,
           arg_max(rel, (ts, seq)) FILTER (WHERE rel IS NOT NULL) AS r_naive,
           arg_max(name, (ts, seq)) FILTER (WHERE name IS NOT NULL) AS last_name,
           arg_max(metacritic_score, (ts, seq)) FILTER (WHERE metacritic_score IS NOT NULL) AS score
    FROM h GROUP BY app_id
),
j AS (
    SELECT h.*, r.last_name, r.score, timezone('UTC', r.r_naive) AS rz
    FROM h JOIN r USING (app_id)
    WHERE r.r_naive IS NOT NULL
)
SELECT app_id,
       coalesce(any_value(last_name), 'Unknown Game (ID: ' || app_id || ')') AS game_name,
       any_value(rz) AS release_date,
       any_value(score) AS metacritic_score,
       avg(google_trends_avg) FILTER (WHERE ts >= rz - INTERVAL 30 DAY AND ts < rz) AS google_trends_avg_pre,
       avg(reddit_recent_posts) FILTER (WHERE ts >= rz - INTERVAL 30 DAY AND ts < rz) AS reddit_posts_avg_pre,
       avg(twitter_recent_count) FILTER (WHERE ts >= rz - INTERVAL 30 DAY AND ts < rz) AS twitter_count_avg_pre,
       arg_max(reddit_subscribers, (ts, seq))
           FILTER (WHERE ts >= rz - INTERVAL 30 DAY AND ts < rz AND reddit_subscribers IS NOT NULL) AS reddit_subs_pre,
       arg_max(reddit_active_users, (ts, seq))
           FILTER (WHERE ts >= rz - INTERVAL 30 DAY AND ts < rz AND reddit_active_users IS NOT NULL) AS reddit_active_pre,
       max(player_count) FILTER (WHERE ts >= rz AND ts < rz + INTERVAL 7 DAY) AS steam_peak_players_7d,
       max(twitch_viewer_count) FILTER (WHERE ts >= rz AND ts < rz + INTERVAL 7 DAY) AS twitch_peak_viewers_7d,
       avg(player_count) FILTER (WHERE ts >= rz AND ts < rz + INTERVAL 30 DAY) AS steam_avg_players_30d,
       avg(twitch_viewer_count) FILTER (WHERE ts >= rz AND ts < rz + INTERVAL 30 DAY) AS twitch_avg_viewers_30d
FROM j
GROUP BY app_id
