-- Start of the week-long post window and the day-long search window per collection.
SELECT DISTINCT snapshot_ts,
       snapshot_ts - INTERVAL 604800 SECOND AS reddit_start,
       snapshot_ts - INTERVAL 86400 SECOND AS twitter_start
FROM api_responses
