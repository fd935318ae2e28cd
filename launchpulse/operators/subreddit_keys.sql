-- Default community key per distinct title.
SELECT name, nullif(lower(regexp_replace(name, '[^\p{L}\p{N}_]', '', 'g')), '') AS subreddit_key
FROM (SELECT DISTINCT name FROM snapshot_history WHERE name IS NOT NULL)
