"""How the platform lookups of each title turn out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchpulse.operators.catalog import PLATFORM_KEYS, resolve_platform_keys
from launchpulse.sources import payloads

#: Response source that each lookup key is sent to, in the order of the keys.
KEY_SOURCES = ["twitch_games", "trends", "reddit", "twitter", "youtube_search"]


def lookup_outcome() -> Column:
    """``failed``, ``empty``, ``other_title`` or ``found`` for a response row.

    A post search that reports errors and no total has failed.  ``other_title`` is a streaming-platform game whose name differs
    from the one looked up by more than case.
    """
    body = lambda schema: F.from_json("body", schema)
    nothing = lambda items: F.coalesce(F.size(items), F.lit(0)) <= 0
    total = body(payloads.TWITTER)["meta"]["total_tweet_count"]
    games = body(payloads.TWITCH_GAMES)["data"]
    source = F.col("source")
    failed = ~F.col("ok") | F.col("body").isNull() | (
        (source == "twitter") & total.isNull() & ~nothing(body(payloads.TWITTER)["errors"]))
    empty = (
        F.when(source == "twitch_games", nothing(games))
        .when(source == "trends", nothing(body(payloads.TRENDS)["points"]))
        .when(source == "reddit", body(payloads.REDDIT)["subscribers"].isNull())
        .when(source == "twitter", F.coalesce(total, F.lit(0)) == 0)
        .when(source == "youtube_search", nothing(body(payloads.YOUTUBE_SEARCH)["items"]))
    )
    other = (source == "twitch_games") & (F.lower(F.try_element_at(games, F.lit(1))["name"]) != F.lower("request_key"))
    return F.when(failed, "failed").when(empty, "empty").when(other, "other_title").otherwise("found")


def review_lookup_keys(responses: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per title and platform: the key looked up, and how many lookups failed, found nothing or another game.

    Titles come from the store details; keys that were never requested have no row.  Of several responses to one request the
    one with the largest ``seq`` counts.  Responses are reduced to their outcome before they are exchanged.
    """
    latest = responses.where(F.col("source").isin(KEY_SOURCES)).groupBy("snapshot_ts", "source", "request_key").agg(
        F.max_by(lookup_outcome(), "seq").alias("outcome"))
    count = lambda outcome: F.count_if(F.col("outcome") == outcome).alias(outcome)
    lookups = latest.groupBy("source", F.col("request_key").alias("lookup_key")).agg(
        F.count("*").alias("lookups"), count("failed"), count("empty"), count("other_title"))
    titles = payloads.steam_app_details(responses).select("name").where("name IS NOT NULL").distinct()
    own = overrides.select("name", *(F.col(k).isNotNull().alias(f"own_{k}") for k in PLATFORM_KEYS))
    key = lambda source, k: F.struct(
        F.lit(source).alias("source"), F.col(k).alias("lookup_key"), F.coalesce(f"own_{k}", F.lit(False)).alias("overridden"))
    keys = resolve_platform_keys(titles, overrides).join(own, "name", "left").select(
        "name", F.inline(F.array(*map(key, KEY_SOURCES, PLATFORM_KEYS))))
    return keys.join(lookups, ["source", "lookup_key"]).select(
        "name", "source", "lookup_key", "overridden", "lookups", "failed", "empty", "other_title")
