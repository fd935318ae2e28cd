import datetime as dt

from helpers import history, ts

from launchpulse.operators.features import fill_numeric_zero, latest_attributes, launch_features
from launchpulse.schemas import feature_columns


def _window_case(spark):
    rel = "Mar 1, 2024"
    rows = [
        ("2024-01-30 23:59:59", 0, 99.0, 1),
        ("2024-01-31 00:00:00", 0, 10.0, 100),
        ("2024-02-15 00:00:00", 0, None, 200),
        ("2024-02-29 23:59:59", 0, 30.0, None),
        ("2024-03-01 00:00:00", 500, 99.0, 900),
        ("2024-03-07 23:59:59", 700, None, None),
        ("2024-03-08 00:00:00", 900, None, None),
        ("2024-03-31 00:00:00", 9999, None, None),
    ]
    return history(spark, [
        {"app_id": 1, "name": "Star Forge", "timestamp": t, "player_count": p, "google_trends_avg": g,
         "reddit_subscribers": s, "release_date": rel}
        for t, p, g, s in rows
    ])


def test_window_edges(spark):
    r = launch_features(_window_case(spark)).collect()
    assert len(r) == 1
    row = r[0]
    assert row["google_trends_avg_pre"] == 20.0
    assert row["reddit_subs_pre"] == 200
    assert row["steam_peak_players_7d"] == 700
    assert row["steam_avg_players_30d"] == 700.0
    assert row["release_date"] == dt.datetime(2024, 3, 1)
    assert row["game_name"] == "Star Forge"


def test_undated_nameless_and_revised(spark):
    h = history(spark, [
        {"app_id": 2, "timestamp": "2024-01-01 00:00:00", "player_count": 5, "release_date": "Coming soon"},
        {"app_id": 3, "timestamp": "2024-01-01 00:00:00", "player_count": 5, "release_date": "Jan 10, 2024"},
        {"app_id": 3, "timestamp": "2024-01-02 00:00:00", "player_count": 7, "release_date": "1 Feb, 2024"},
        {"app_id": 3, "timestamp": "2024-01-03 00:00:00", "player_count": 7, "release_date": "Q3 2024"},
        # Seen only years after release: every window column is NULL.
        {"app_id": 4, "name": "Old", "timestamp": "2024-01-01 00:00:00", "player_count": 9, "release_date": "2015-05-05"},
    ])
    rows = {r["app_id"]: r for r in launch_features(h).collect()}
    assert set(rows) == {3, 4}
    assert rows[3]["release_date"] == dt.datetime(2024, 2, 1)
    assert rows[3]["game_name"] == "Unknown Game (ID: 3)"
    assert rows[3]["steam_peak_players_7d"] is None
    assert all(rows[4][c] is None for c, _ in feature_columns()[4:])


def test_empty_input_keeps_schema(spark):
    h = history(spark, [])
    out = launch_features(h)
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == feature_columns()
    assert out.count() == 0


def test_post_launch_rows_do_not_change_pre_columns(spark):
    base = _window_case(spark)
    extra = history(spark, [{"app_id": 1, "timestamp": "2024-03-02 00:00:00", "player_count": 123456,
                             "google_trends_avg": 1.0, "reddit_subscribers": 5, "release_date": "Mar 1, 2024",
                             "seq": 100}])
    pre = [c for c, _ in feature_columns() if c.endswith("_pre")]
    a = launch_features(base).select(pre).first()
    b = launch_features(base.unionByName(extra)).select(pre).first()
    assert a == b


def test_windows_of_other_lengths(spark):
    out = launch_features(_window_case(spark), 5, 3, 10).first()
    assert out["google_trends_avg_pre"] == 30.0
    assert out["steam_peak_players_3d"] == 500
    assert out["steam_avg_players_10d"] == (500 + 700 + 900) / 3


def test_latest_attributes_independent(spark):
    h = history(spark, [
        {"app_id": 1, "name": "A", "timestamp": "2024-01-01 00:00:00", "metacritic_score": 80.0},
        {"app_id": 1, "name": None, "timestamp": "2024-01-02 00:00:00", "release_date": "Mar 2024"},
        {"app_id": 1, "name": "B", "timestamp": "2024-01-03 00:00:00", "release_date": "TBA"},
    ])
    r = latest_attributes(h).first()
    assert (r["game_name"], r["release_date"], r["metacritic_score"]) == ("B", dt.datetime(2024, 3, 1), 80.0)


def test_fill_numeric_zero_keeps_id_and_text(spark):
    out = fill_numeric_zero(launch_features(_window_case(spark))).first()
    assert out["twitch_peak_viewers_7d"] == 0
    assert out["game_name"] == "Star Forge"
    assert ts("2024-03-01 00:00:00") == out["release_date"]
