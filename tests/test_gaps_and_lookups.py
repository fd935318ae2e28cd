"""Gaps in the history, lookups that go wrong, and how early signals tell launches apart."""

import helpers
from pyspark.sql import functions as F

from launchpulse.operators.gaps import fill_history_gaps, filled_gaps
from launchpulse.operators.lead_times import with_mean_rank
from launchpulse.operators.lookups import lookup_outcome


def test_gaps_between_near_polls_are_filled_and_every_row_stays(spark):
    rows = [
        {"app_id": 1, "timestamp": "2025-03-01 12:00:00", "player_count": 100, "google_trends_avg": 5.0},
        {"app_id": 1, "timestamp": "2025-03-02 00:00:00", "player_count": 0, "google_trends_avg": float("nan")},
        {"app_id": 1, "timestamp": "2025-03-03 00:00:00", "player_count": 160},
        # Too far from the next value, and no value after it.
        {"app_id": 1, "timestamp": "2025-03-04 00:00:00", "player_count": 0},
        {"app_id": 1, "timestamp": "2025-03-09 00:00:00", "player_count": 10},
        {"app_id": 2, "timestamp": "2025-03-01 12:00:00", "player_count": 0},
        {"app_id": None, "timestamp": "2025-03-02 00:00:00", "player_count": 0},
        {"app_id": 3, "timestamp": None, "player_count": 7},
        # Three polls of one time: the gap takes the mean of the other two.
        {"app_id": 4, "timestamp": "2025-03-01 12:00:00", "player_count": 4, "seq": 20},
        {"app_id": 4, "timestamp": "2025-03-01 12:00:00", "player_count": 0, "seq": 21},
        {"app_id": 4, "timestamp": "2025-03-01 12:00:00", "player_count": 9, "seq": 22},
    ]
    history = helpers.history(spark, rows + [rows[1] | {"seq": 1}])
    filled = fill_history_gaps(history).persist()
    got = {(r["seq"], r["metric"]): r["value"] for r in filled_gaps(filled).collect()}
    assert got == {(1, "player_count"): 120.0, (21, "player_count"): 6.5}
    assert filled.count() == history.count() and filled.columns == history.columns + ["estimates"]
    stored = {r["seq"]: r["player_count"] for r in filled.collect()}
    assert stored == {0: 100, 1: 120, 2: 160, 3: 0, 4: 10, 5: 0, 6: 0, 7: 7, 20: 4, 21: 7, 22: 9}
    assert fill_history_gaps(history.limit(0)).count() == 0


def test_mean_ranks(spark):
    values = [0.0, 0.0, -3.0, 2.5, 2.5, 2.5, 1e9, 40.0, 41.0]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0)], "g string, v double")
    got = {(r["g"], r["v"]): r["k"] for r in with_mean_rank(rows, ["g"], "v", "k").collect()}
    mean_rank = lambda v: sum(i + 1 for i, x in enumerate(sorted(values)) if x == v) / values.count(v)
    assert got == {("a", v): mean_rank(v) for v in values} | {("b", 1.0): 1.0}


def test_outcomes_of_lookups(spark):
    # Made-up responses.
    cases = [
        ("twitch_games", True, '{"data": [{"id": "1", "name": "ALPHA"}]}', "found"),
        ("twitch_games", True, '{"data": [{"id": "1", "name": "Alpha 2"}]}', "other_title"),
        ("twitch_games", True, '{"data": [{"id": "1"}]}', "found"),
        ("twitch_games", True, '{"data": []}', "empty"),
        ("trends", True, "{}", "empty"),
        ("trends", False, '{"points": [{"interest": 3}]}', "failed"),
        ("reddit", True, '{"subscribers": 0}', "found"),
        ("reddit", True, '{"accounts_active": 4}', "empty"),
        ("twitter", True, '{"errors": ["limit"]}', "failed"),
        ("twitter", True, '{"errors": ["limit"], "meta": {"total_tweet_count": 2}}', "found"),
        ("twitter", True, '{"meta": {"total_tweet_count": 0}}', "empty"),
        ("youtube_search", True, None, "failed"),
        ("youtube_search", True, '{"items": [{"id": {"videoId": "v"}}]}', "found"),
    ]
    rows = spark.createDataFrame([(i, s, "Alpha", ok, body) for i, (s, ok, body, _) in enumerate(cases)],
                                 "i int, source string, request_key string, ok boolean, body string")
    got = [r["o"] for r in rows.select("i", lookup_outcome().alias("o")).orderBy(F.col("i")).collect()]
    assert got == [c[3] for c in cases]
