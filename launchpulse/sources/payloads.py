"""Decoding landed API responses.

Responses land as rows ``(seq, snapshot_ts, source, request_key, ok, body)``
with the raw JSON text in ``body``.  A request retried or landed twice keeps
only its latest row (largest ``seq``) per collection and key; each decoder then
parses only the fields it needs with ``from_json`` and higher-order functions,
all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Body schemas, listing only the fields that are read.
STEAM_PLAYERS = "struct<response: struct<player_count: bigint>>"
STEAM_DETAILS = (
    "map<string, struct<success: boolean, data: struct<name: string, release_date: struct<date: string>, "
    "metacritic: struct<score: int>, genres: array<struct<description: string>>, "
    "price_overview: struct<final_formatted: string>, is_free: boolean>>>"
)
TWITCH_GAMES = "struct<data: array<struct<id: string, name: string>>>"
TWITCH_STREAMS = "struct<data: array<struct<viewer_count: bigint>>>"
TRENDS = "struct<geo: string, points: array<struct<date: date, interest: int, isPartial: boolean>>>"
REDDIT = "struct<subscribers: bigint, accounts_active: bigint, posts_ok: boolean, posts: array<struct<created_utc: double>>>"
TWITTER = "struct<meta: struct<total_tweet_count: bigint>, errors: array<string>>"
YOUTUBE_SEARCH = "struct<items: array<struct<id: struct<videoId: string>>>>"
YOUTUBE_VIDEOS = "struct<items: array<struct<statistics: struct<viewCount: string, likeCount: string>>>>"

# Look-back lengths in seconds by time filter name; other names count from epoch 0.
REDDIT_WINDOWS = {"hour": 3600, "day": 86400, "week": 604800, "month": 2592000, "year": 31536000}
TWITTER_MIN_SECONDS = 15
TWITTER_MAX_SECONDS = 7 * 86400


def latest_responses(responses: DataFrame, source: str, ok_only: bool = False) -> DataFrame:
    """One row per (snapshot_ts, request_key) of ``source``: the one with the largest ``seq``.

    Keys have a handful of rows at most, so rows are exchanged by key and the
    latest is picked after the exchange; response bodies are never sorted on
    the scan side.
    """
    r = responses.where(F.col("source") == source)
    if ok_only:
        r = r.where(F.col("ok"))
    latest = Window.partitionBy("snapshot_ts", "request_key").orderBy(F.col("seq").desc())
    return (
        r.select("snapshot_ts", "request_key", "ok", "body", "seq", F.row_number().over(latest).alias("_rn"))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def _json(schema: str) -> Column:
    return F.from_json(F.col("body"), schema)


def steam_player_counts(responses: DataFrame) -> DataFrame:
    """Players per title per collection; 0 for a failed request or a missing count."""
    r = latest_responses(responses, "steam_players")
    count = F.when(F.col("ok"), _json(STEAM_PLAYERS)["response"]["player_count"])
    return r.select(
        "snapshot_ts",
        F.col("request_key").try_cast("bigint").alias("app_id"),
        F.coalesce(count, F.lit(0)).cast("bigint").alias("player_count"),
    )


def genre_text(genres: Column) -> Column:
    """Descriptions joined by commas in order; a missing description leaves an empty slot."""
    return F.array_join(F.transform(genres, lambda g: F.coalesce(g["description"], F.lit(""))), ",")


def _details_entries(responses: DataFrame) -> DataFrame:
    r = latest_responses(responses, "steam_details", ok_only=True)
    entry = F.element_at(_json(STEAM_DETAILS), F.col("request_key"))
    return r.select("snapshot_ts", "request_key", entry.alias("e")).where(
        F.col("e").isNotNull() & F.col("e.data").isNotNull() & F.coalesce(F.col("e.success"), F.lit(True))
    )


def genre_lists(responses: DataFrame) -> DataFrame:
    """Comma-joined genres of each store details response ('' for none listed, NULL if absent)."""
    e = _details_entries(responses)
    return e.select("snapshot_ts", "request_key", genre_text(F.col("e.data.genres")).alias("genres"))


def _blank(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def steam_app_details(responses: DataFrame) -> DataFrame:
    """Title, release text, score, genres, price and free flag of each details response."""
    e = _details_entries(responses)
    d = F.col("e.data")
    return e.select(
        "snapshot_ts",
        F.col("request_key").try_cast("bigint").alias("app_id"),
        _blank(d["name"]).alias("name"),
        _blank(d["release_date"]["date"]).alias("release_date"),
        d["metacritic"]["score"].cast("double").alias("metacritic_score"),
        _blank(genre_text(d["genres"])).alias("genres"),
        _blank(d["price_overview"]["final_formatted"]).alias("price"),
        F.coalesce(d["is_free"], F.lit(False)).alias("is_free"),
    )


def steam_app_list(responses: DataFrame, source: str = "steam_app_list",
                   path: str = "$.applist.apps",
                   element: str = "struct<appid: bigint, name: string>") -> DataFrame:
    """Expand landed app-list responses into one row per listed app (path and schema given by the caller)."""
    r = latest_responses(responses, source, ok_only=True)
    apps = F.from_json(F.get_json_object(F.col("body"), path), f"array<{element}>")
    return r.select("snapshot_ts", F.inline(apps))


def twitch_game_ids(responses: DataFrame) -> DataFrame:
    """Id of the first search result per looked-up name; NULL when failed or empty."""
    r = latest_responses(responses, "twitch_games")
    first = F.try_element_at(_json(TWITCH_GAMES)["data"], F.lit(1))
    return r.select(
        "snapshot_ts", F.col("request_key").alias("twitch_name"), F.when(F.col("ok"), first["id"]).alias("twitch_id")
    )


def _clamp(n: int, lo: int, hi: int) -> int:
    return max(lo, min(hi, int(n)))


def twitch_streams(responses: DataFrame, first: int = 100) -> DataFrame:
    """Streams of each game's first page, at most ``first`` (clamped to 1..100)."""
    n = _clamp(first, 1, 100)
    r = latest_responses(responses, "twitch_streams", ok_only=True)
    page = F.slice(F.coalesce(_json(TWITCH_STREAMS)["data"], F.array()), 1, n)
    return r.select("snapshot_ts", F.col("request_key").alias("twitch_id"), F.posexplode(page).alias("p", "s")).select(
        "snapshot_ts", "twitch_id", (F.col("p") + 1).cast("int").alias("pos"), F.col("s.viewer_count").alias("viewer_count")
    )


def twitch_viewership(responses: DataFrame, first: int = 100) -> DataFrame:
    """Viewers over the first streams; 0 without streams, NULL when the request failed."""
    n = _clamp(first, 1, 100)
    r = latest_responses(responses, "twitch_streams")
    page = F.slice(F.coalesce(_json(TWITCH_STREAMS)["data"], F.array()), 1, n)
    total = F.aggregate(page, F.lit(0).cast("bigint"), lambda acc, s: acc + F.coalesce(s["viewer_count"], F.lit(0)))
    return r.select(
        "snapshot_ts", F.col("request_key").alias("twitch_id"), F.when(F.col("ok"), total).alias("viewers")
    )


def trends_interest(responses: DataFrame) -> DataFrame:
    """One row per dated interest point (partial points kept, the flag dropped)."""
    r = latest_responses(responses, "trends", ok_only=True)
    return r.select("snapshot_ts", F.col("request_key").alias("keyword"),
                    F.explode(_json(TRENDS)["points"]).alias("pt")).select(
        "snapshot_ts", "keyword", F.col("pt.date").alias("point_date"), F.col("pt.interest").alias("interest")
    )


def trends_average(responses: DataFrame) -> DataFrame:
    """Mean interest per keyword per collection; 0 for no points, NULL when failed."""
    r = latest_responses(responses, "trends")
    vals = F.filter(F.transform(F.coalesce(_json(TRENDS)["points"], F.array()), lambda p: p["interest"]),
                    lambda v: v.isNotNull())
    total = F.aggregate(vals, F.lit(0).cast("double"), lambda acc, v: acc + v)
    mean = F.when(F.size(vals) > 0, total / F.size(vals)).otherwise(F.lit(0.0))
    return r.select("snapshot_ts", F.col("request_key").alias("keyword"), F.when(F.col("ok"), mean).alias("trends_avg"))


def reddit_communities(responses: DataFrame) -> DataFrame:
    """Subscribers and active users per community; NULL when failed."""
    r = latest_responses(responses, "reddit")
    b = _json(REDDIT)
    return r.select(
        "snapshot_ts",
        F.col("request_key").alias("subreddit"),
        F.when(F.col("ok"), b["subscribers"]).alias("subscribers"),
        F.when(F.col("ok"), b["accounts_active"]).alias("active_users"),
    )


def lookback_seconds(time_filter: str) -> int | None:
    return REDDIT_WINDOWS.get(time_filter)


def reddit_recent_posts(responses: DataFrame, time_filter: str = "week", cap: int = 250) -> DataFrame:
    """Posts created since the look-back start (inclusive), capped; NULL when the listing failed."""
    r = latest_responses(responses, "reddit")
    b = _json(REDDIT)
    secs = lookback_seconds(time_filter)
    start = (F.col("snapshot_ts").cast("double") - F.lit(float(secs))) if secs is not None else F.lit(0.0)
    posts = F.coalesce(b["posts"], F.array())
    recent = F.size(F.filter(posts, lambda p: p["created_utc"] >= start))
    ok = F.col("ok") & F.coalesce(b["posts_ok"], F.lit(True))
    return r.select(
        "snapshot_ts",
        F.col("request_key").alias("subreddit"),
        F.when(ok, F.least(recent, F.lit(cap))).cast("bigint").alias("recent_posts"),
    )


def twitter_counts(responses: DataFrame) -> DataFrame:
    """Reported total per query; NULL when failed or on errors, else 0."""
    r = latest_responses(responses, "twitter")
    b = _json(TWITTER)
    count = F.when(b["meta"]["total_tweet_count"].isNotNull(), b["meta"]["total_tweet_count"]).when(
        F.coalesce(F.size(b["errors"]), F.lit(0)) > 0, F.lit(None).cast("bigint")
    ).otherwise(F.lit(0).cast("bigint"))
    return r.select("snapshot_ts", F.col("request_key").alias("query"), F.when(F.col("ok"), count).alias("recent_count"))


def youtube_search_hits(responses: DataFrame, max_results: int = 5) -> DataFrame:
    """First ``max_results`` (clamped to 1..50) video ids of each search response, in order."""
    n = _clamp(max_results, 1, 50)
    r = latest_responses(responses, "youtube_search", ok_only=True)
    items = F.slice(F.coalesce(_json(YOUTUBE_SEARCH)["items"], F.array()), 1, n)
    return r.select("snapshot_ts", F.col("request_key").alias("query"), F.posexplode(items).alias("p", "it")).select(
        "snapshot_ts", "query", (F.col("p") + 1).cast("int").alias("pos"), F.col("it.id.videoId").alias("video_id")
    )


def youtube_video_stats(responses: DataFrame, max_results: int = 5) -> DataFrame:
    """View and like counts of each search hit; hits without a statistics record drop out."""
    hits = youtube_search_hits(responses, max_results)
    vids = latest_responses(responses, "youtube_videos", ok_only=True)
    first = F.try_element_at(_json(YOUTUBE_VIDEOS)["items"], F.lit(1))
    stats = vids.select("snapshot_ts", F.col("request_key").alias("video_id"), first.alias("it")).where(
        F.col("it").isNotNull()
    )
    return hits.join(stats, ["snapshot_ts", "video_id"]).select(
        "snapshot_ts",
        "query",
        "pos",
        "video_id",
        F.col("it.statistics.viewCount").try_cast("bigint").alias("view_count"),
        F.col("it.statistics.likeCount").try_cast("bigint").alias("like_count"),
    )


def youtube_engagement(responses: DataFrame, max_results: int = 5) -> DataFrame:
    """Total views, mean views and mean likes of the top videos per search response."""
    n = _clamp(max_results, 1, 50)
    searches = latest_responses(responses, "youtube_search", ok_only=True).select(
        "snapshot_ts",
        F.col("request_key").alias("query"),
        F.size(F.slice(F.coalesce(_json(YOUTUBE_SEARCH)["items"], F.array()), 1, n)).cast("int").alias("hit_count"),
    )
    stats = youtube_video_stats(responses, max_results).groupBy("snapshot_ts", "query").agg(
        F.count("*").alias("_m"),
        F.sum(F.coalesce(F.col("view_count"), F.lit(0))).alias("_views"),
        F.sum(F.coalesce(F.col("like_count"), F.lit(0))).alias("_likes"),
    )
    j = searches.join(stats, ["snapshot_ts", "query"], "left")
    m = F.coalesce(F.col("_m"), F.lit(0))
    return j.select(
        "snapshot_ts",
        "query",
        "hit_count",
        F.coalesce(F.col("_views"), F.lit(0)).cast("bigint").alias("total_views"),
        F.when(m > 0, F.col("_views") / m).otherwise(F.lit(0.0)).alias("avg_views"),
        F.when(m > 0, F.col("_likes") / m).otherwise(F.lit(0.0)).alias("avg_likes"),
    )


def lookback_bounds(responses: DataFrame, time_filter: str = "week", twitter_minutes: float = 1440) -> DataFrame:
    """Start of the community-post and post-search windows for each collection time."""
    secs = lookback_seconds(time_filter)
    tw = max(TWITTER_MIN_SECONDS, min(TWITTER_MAX_SECONDS, float(twitter_minutes) * 60))
    ts = responses.select("snapshot_ts").distinct()
    epoch = F.col("snapshot_ts").cast("double")
    reddit = F.timestamp_seconds(epoch - F.lit(float(secs))) if secs is not None else F.timestamp_seconds(F.lit(0))
    return ts.select(
        "snapshot_ts",
        reddit.alias("reddit_start"),
        F.timestamp_seconds(epoch - F.lit(float(tw))).alias("twitter_start"),
    )
