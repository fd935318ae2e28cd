"""Assembling collection snapshots from decoded responses, the catalog and overrides.

Every platform source is reduced to one row per (collection, key) before it is
joined, so retries and duplicated landings can never fan rows out.  All joins
are equi-joins on (snapshot_ts, key); Spark picks broadcast or sort-merge
joins from sizes at run time (AQE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.operators.catalog import assign_category, resolve_platform_keys
from launchpulse.schemas import SNAPSHOT_COLUMNS
from launchpulse.sources import payloads as pl

SIGNAL_COLUMNS = [
    ("google_trends_avg", "double"),
    ("reddit_subscribers", "bigint"),
    ("reddit_active_users", "bigint"),
    ("reddit_recent_posts", "bigint"),
    ("twitter_recent_count", "bigint"),
    ("youtube_total_views", "bigint"),
    ("youtube_avg_views", "double"),
    ("youtube_avg_likes", "double"),
]
DETAIL_FIELDS = ["name", "release_date", "metacritic_score", "genres", "price", "is_free"]


def attach_details(responses: DataFrame) -> DataFrame:
    """Player counts with store details; titles without details keep NULL detail columns."""
    counts = pl.steam_player_counts(responses)
    details = pl.steam_app_details(responses)
    return counts.join(details, ["snapshot_ts", "app_id"], "left").select(
        "snapshot_ts", "app_id", "player_count", *DETAIL_FIELDS
    )


def _titles_per_collection(details: DataFrame) -> DataFrame:
    return details.where(F.col("name").isNotNull() & (F.col("name") != "")).select("snapshot_ts", "name").distinct()


def _keys(titles: DataFrame, overrides: DataFrame) -> DataFrame:
    """Lookup keys of every (snapshot_ts, name); keys depend on the name only."""
    names = titles.select("name").distinct()
    keys = resolve_platform_keys(names, overrides)
    return titles.join(keys, "name", "left")


def external_signals(responses: DataFrame, overrides: DataFrame, titles: DataFrame | None = None) -> DataFrame:
    """One row per (collection, title) with search, community, post and video signals.

    ``titles`` (snapshot_ts, name) defaults to every title in the store
    details; snapshot assembly passes the titles of its own rows instead.
    """
    if titles is None:
        titles = _titles_per_collection(pl.steam_app_details(responses))
    k = _keys(titles, overrides)
    nonblank = lambda c: F.when(F.col(c) != "", F.col(c))
    k = k.select(
        "snapshot_ts",
        "name",
        nonblank("google_trends_keyword").alias("kw"),
        nonblank("reddit_subreddit").alias("sub"),
        nonblank("twitter_query").alias("tq"),
        nonblank("youtube_query").alias("yq"),
    )
    trends = pl.trends_average(responses).withColumnRenamed("keyword", "kw")
    comm = pl.reddit_communities(responses).withColumnRenamed("subreddit", "sub")
    posts = pl.reddit_recent_posts(responses, "week").withColumnRenamed("subreddit", "sub")
    tw = pl.twitter_counts(responses).withColumnRenamed("query", "tq")
    yt = pl.youtube_engagement(responses).withColumnRenamed("query", "yq")
    out = (
        k.join(trends, ["snapshot_ts", "kw"], "left")
        .join(comm, ["snapshot_ts", "sub"], "left")
        .join(posts, ["snapshot_ts", "sub"], "left")
        .join(tw, ["snapshot_ts", "tq"], "left")
        .join(yt, ["snapshot_ts", "yq"], "left")
    )
    has_hits = F.col("hit_count") > 0
    return out.select(
        "snapshot_ts",
        "name",
        F.col("trends_avg").cast("double").alias("google_trends_avg"),
        F.col("subscribers").cast("bigint").alias("reddit_subscribers"),
        F.col("active_users").cast("bigint").alias("reddit_active_users"),
        F.col("recent_posts").cast("bigint").alias("reddit_recent_posts"),
        F.col("recent_count").cast("bigint").alias("twitter_recent_count"),
        F.when(has_hits, F.col("total_views")).cast("bigint").alias("youtube_total_views"),
        F.when(has_hits, F.col("avg_views")).cast("double").alias("youtube_avg_views"),
        F.when(has_hits, F.col("avg_likes")).cast("double").alias("youtube_avg_likes"),
    )


def attach_twitch(details_rows: DataFrame, responses: DataFrame, overrides: DataFrame) -> DataFrame:
    """Viewers per row through two hops: title to stream-platform id to viewer total."""
    titles = _titles_per_collection(details_rows)
    keys = _keys(titles, overrides).select("snapshot_ts", "name", "twitch_name")
    ids = pl.twitch_game_ids(responses)
    views = pl.twitch_viewership(responses)
    rows = details_rows.select("snapshot_ts", "app_id", "name")
    j = (
        rows.join(keys, ["snapshot_ts", "name"], "left")
        .join(ids, ["snapshot_ts", "twitch_name"], "left")
        .join(views, ["snapshot_ts", "twitch_id"], "left")
    )
    return j.select("snapshot_ts", "app_id", "twitch_name", F.col("viewers").cast("bigint").alias("twitch_viewer_count"))


def attach_signals(details_rows: DataFrame, signals: DataFrame) -> DataFrame:
    """External signals on each row by exact title; shared titles share signals."""
    rows = details_rows.select("snapshot_ts", "app_id", "name")
    return rows.join(signals, ["snapshot_ts", "name"], "left").select(
        "snapshot_ts", "app_id", *[c for c, _ in SIGNAL_COLUMNS]
    )


def build_snapshot(
    responses: DataFrame,
    catalog: DataFrame,
    overrides: DataFrame,
    include_details: bool = True,
    include_twitch: bool = True,
    include_external: bool = True,
) -> DataFrame:
    """The 19-column snapshot of every collection: one row per title id per collection."""
    base = attach_details(responses) if include_details else pl.steam_player_counts(responses).select(
        "snapshot_ts", "app_id", "player_count", *[F.lit(None).alias(c) for c in DETAIL_FIELDS]
    )
    base = base.where(F.col("app_id").isNotNull())
    ids = base.select("app_id").distinct()
    cats = assign_category(ids, catalog)
    out = base.join(cats, "app_id", "left")
    if include_details and include_twitch:
        tw = attach_twitch(base, responses, overrides).select("snapshot_ts", "app_id", "twitch_viewer_count")
        out = out.join(tw, ["snapshot_ts", "app_id"], "left")
    if include_details and include_external:
        sig = attach_signals(base, external_signals(responses, overrides, _titles_per_collection(base)))
        out = out.join(sig, ["snapshot_ts", "app_id"], "left")
    cols = []
    present = set(out.columns)
    for name, t in SNAPSHOT_COLUMNS:
        src = "snapshot_ts" if name == "timestamp" else name
        c = F.col(src) if src in present else F.lit(None)
        if t == "string":
            c = F.nullif(c.cast("string"), F.lit(""))
        cols.append(c.cast(t).alias(name))
    return out.select(*cols)
