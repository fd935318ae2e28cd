-- Runs of consecutive polls of a title with equal store details.
WITH h AS (
    SELECT DISTINCT ON (seq) app_id, "timestamp" AS ts, seq, name, release_date,
           CASE WHEN isnan(metacritic_score) THEN NULL ELSE metacritic_score END AS metacritic_score, genres, price, is_free
    FROM snapshot_history
    WHERE app_id IS NOT NULL AND "timestamp" IS NOT NULL AND name IS NOT NULL
),
d AS (SELECT *, row(name, release_date, metacritic_score, genres, price, is_free) AS details FROM h),
s AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 AND details IS NOT DISTINCT FROM lag(details) OVER w THEN 0 ELSE 1 END AS start
    FROM d WINDOW w AS (PARTITION BY app_id ORDER BY ts, seq)
),
v AS (SELECT *, sum(start) OVER (PARTITION BY app_id ORDER BY ts, seq) AS version FROM s),
r AS (
    SELECT app_id, CAST(version AS INTEGER) AS version, min(ts) AS valid_from, count(*) AS polls, arg_min(seq, (ts, seq)) AS first_seq
    FROM v GROUP BY app_id, version
)
SELECT r.app_id, r.version, r.valid_from, lead(r.valid_from) OVER (PARTITION BY r.app_id ORDER BY r.version) AS valid_to,
       h.name, h.release_date, h.metacritic_score, h.genres, h.price, h.is_free, r.polls
FROM r JOIN h ON h.seq = r.first_seq
