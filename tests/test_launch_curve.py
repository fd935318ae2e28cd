import datetime as dt

import pytest
from helpers import history
from launchpulse.operators.reports import launch_curve


def _curve_case(spark):
    return history(spark, [
        # Title 1 releases on Mar 1: two polls on day 0, a poll without a count on day 1, the last second
        # of day 30, and polls before the release and on day 31 that fall outside the curve.
        {"app_id": 1, "timestamp": "2024-02-29 23:59:59", "player_count": 7, "release_date": "Mar 1, 2024"},
        {"app_id": 1, "timestamp": "2024-03-01 00:00:00", "player_count": 100, "release_date": "Mar 1, 2024"},
        {"app_id": 1, "timestamp": "2024-03-01 12:00:00", "player_count": 300, "release_date": "Mar 1, 2024"},
        {"app_id": 1, "timestamp": "2024-03-02 08:00:00", "player_count": None, "release_date": "Mar 1, 2024"},
        {"app_id": 1, "timestamp": "2024-03-31 23:59:59", "player_count": 50, "release_date": "Mar 1, 2024"},
        {"app_id": 1, "timestamp": "2024-04-01 00:00:00", "player_count": 999, "release_date": "Mar 1, 2024"},
        # Title 2: its latest poll moves the release to Mar 2, which decides every poll's day.
        {"app_id": 2, "timestamp": "2024-03-02 10:00:00", "player_count": 200, "release_date": "Mar 1, 2024"},
        {"app_id": 2, "timestamp": "2024-03-03 10:00:00", "player_count": 400, "release_date": "2024-03-02"},
        {"app_id": 2, "timestamp": "2024-03-04 10:00:00", "player_count": 800, "release_date": "unknown"},
        # Title 3 has no parseable release date and is left out.
        {"app_id": 3, "timestamp": "2024-03-01 10:00:00", "player_count": 5000, "release_date": "TBA"},
        # Rows without id or time are not polls.
        {"app_id": None, "timestamp": "2024-03-01 10:00:00", "player_count": 1, "release_date": "Mar 1, 2024"},
    ])


def test_launch_curve_days_and_statistics(spark):
    rows = {r["days_since_release"]: r.asDict() for r in launch_curve(_curve_case(spark)).collect()}
    assert sorted(rows) == [0, 1, 2, 30]
    assert rows[0] == {"days_since_release": 0, "titles": 2, "polls": 3, "player_polls": 3,
                       "mean_player_count": 200.0, "median_player_count": 200.0}
    assert rows[1] == {"days_since_release": 1, "titles": 2, "polls": 2, "player_polls": 1,
                       "mean_player_count": 400.0, "median_player_count": 400.0}
    assert rows[2]["titles"] == 1 and rows[2]["median_player_count"] == 800.0
    assert rows[30]["polls"] == 1 and rows[30]["mean_player_count"] == 50.0


def test_launch_curve_median_interpolates(spark):
    h = history(spark, [
        {"app_id": i, "timestamp": "2024-03-01 06:00:00", "player_count": p, "release_date": "Mar 1, 2024"}
        for i, p in enumerate([10, 20, 40, 1000])
    ])
    (r,) = launch_curve(h, max_days=0).collect()
    assert r["median_player_count"] == pytest.approx(30.0)
    assert r["mean_player_count"] == pytest.approx(267.5)
