import datetime as dt
import json

import pytest
from launchpulse.ml.prepare import impute_median, train_test_split
from launchpulse.operators.conform import filter_history
from launchpulse.operators.reports import api_statistics
from launchpulse.sources import payloads as pl

T0 = dt.datetime(2025, 11, 1, 0, 0, 0)
SCHEMA = "seq bigint, snapshot_ts timestamp, source string, request_key string, ok boolean, body string"


def _resp(spark, rows):
    return spark.createDataFrame(
        [(i, T0, s, k, ok, json.dumps(b) if isinstance(b, dict) else b) for i, (s, k, ok, b) in enumerate(rows)], SCHEMA
    )


def test_twitch_viewership(spark):
    r = _resp(spark, [
        ("twitch_streams", "a", True, {"data": [{"viewer_count": 10}, {"user_name": "x"}, {"viewer_count": 5}]}),
        ("twitch_streams", "b", True, {"data": []}),
        ("twitch_streams", "c", False, None),
    ])
    got = {x["twitch_id"]: x["viewers"] for x in pl.twitch_viewership(r).collect()}
    assert got == {"a": 15, "b": 0, "c": None}
    assert pl.twitch_streams(r, 1).count() == 1


def test_reddit_recent_posts_cap_and_edge(spark):
    start = T0.replace(tzinfo=dt.timezone.utc).timestamp() - 604800
    many = {"subscribers": 5, "accounts_active": 1, "posts_ok": True,
            "posts": [{"created_utc": start + 10 + i} for i in range(300)]}
    edge = {"subscribers": 5, "posts_ok": True, "posts": [{"created_utc": start}, {"created_utc": start - 1}]}
    failed_listing = {"subscribers": 5, "posts_ok": False, "posts": []}
    r = _resp(spark, [("reddit", "many", True, many), ("reddit", "edge", True, edge),
                      ("reddit", "nolist", True, failed_listing)])
    got = {x["subreddit"]: x["recent_posts"] for x in pl.reddit_recent_posts(r, "week").collect()}
    assert got == {"many": 250, "edge": 1, "nolist": None}


def test_youtube_engagement(spark):
    r = _resp(spark, [
        ("youtube_search", "q", True, {"items": [{"id": {"videoId": "v1"}}, {"id": {"videoId": "v2"}}]}),
        ("youtube_search", "empty", True, {"items": []}),
        ("youtube_videos", "v1", True, {"items": [{"statistics": {"viewCount": "100", "likeCount": "10"}}]}),
        ("youtube_videos", "v2", True, {"items": [{"statistics": {"viewCount": "300"}}]}),
    ])
    got = {x["query"]: x for x in pl.youtube_engagement(r).collect()}
    assert (got["q"]["total_views"], got["q"]["avg_views"], got["q"]["avg_likes"]) == (400, 200.0, 5.0)
    assert (got["empty"]["hit_count"], got["empty"]["total_views"]) == (0, 0)


def test_player_counts_zero_on_failure_and_latest_seq(spark):
    r = _resp(spark, [
        ("steam_players", "7", True, {"response": {"player_count": 3}}),
        ("steam_players", "7", True, {"response": {"player_count": 9}}),
        ("steam_players", "8", False, None),
        ("steam_players", "9", True, {"response": {}}),
    ])
    got = {x["app_id"]: x["player_count"] for x in pl.steam_player_counts(r).collect()}
    assert got == {7: 9, 8: 0, 9: 0}


def test_twitter_counts(spark):
    r = _resp(spark, [("twitter", "a", True, {"meta": {"total_tweet_count": 4}}), ("twitter", "b", True, {}),
                      ("twitter", "c", True, {"errors": ["rate"]}), ("twitter", "d", False, None)])
    got = {x["query"]: x["recent_count"] for x in pl.twitter_counts(r).collect()}
    assert got == {"a": 4, "b": 0, "c": None, "d": None}


def test_api_error_rate(spark):
    df = spark.createDataFrame([(1, "steam", 3, None)], "request_id bigint, platform string, failed_attempts int, cached_key string")
    assert api_statistics(df).first()["error_rate"] == 300.0


def test_end_date_is_midnight(spark):
    df = spark.createDataFrame([(1, "x", dt.datetime(2024, 1, 2, 0, 0)), (1, "x", dt.datetime(2024, 1, 2, 9, 0))],
                               "app_id bigint, category string, timestamp timestamp")
    assert filter_history(df, end_date="2024-01-02").count() == 1
