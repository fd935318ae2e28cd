-- Overrides that equal no title, with the titles whose spelling differs only in case, blanks, marks or edition tags.
WITH titles AS (SELECT DISTINCT name FROM snapshot_history WHERE name <> ''),
names AS (SELECT name FROM titles UNION SELECT name FROM platform_overrides),
cleaned AS (
    SELECT name, trim(regexp_replace(
               regexp_replace(
                   replace(replace(replace(replace(upper(name), '™', ''), '®', ''), '(R)', ''), '(TM)', ''),
                   '(?i)[:(]\s*\d{4}\s*(Edition|Update)?\s*[)]?', '', 'g'),
               '(?i)\s*:\s*(Definitive|Ultimate|GOTY|Standard|Deluxe|Gold|Collector''s|Anniversary|Remastered|Legacy|Founder''s)(\s+(Edition|Version|Pack))?$',
               '', 'g'), E' \t\n\r') AS clean
    FROM names
),
keys AS (SELECT name, CASE WHEN regexp_matches(clean, '[\p{L}\p{N}]') THEN regexp_replace(clean, '\s+', ' ', 'g') END AS key FROM cleaned),
free AS (SELECT name AS title, key FROM titles JOIN keys USING (name) WHERE name NOT IN (SELECT name FROM platform_overrides))
SELECT o.name, f.title, o.twitch_name, o.google_trends_keyword, o.reddit_subreddit, o.twitter_query, o.youtube_query
FROM platform_overrides o JOIN keys k USING (name) LEFT JOIN free f ON f.key = k.key
WHERE o.name NOT IN (SELECT name FROM titles)
