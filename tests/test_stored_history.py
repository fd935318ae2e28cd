"""Stored history keeps every load and serves the same features as the raw rows."""

import os
import tempfile

from helpers import history
from launchpulse.operators.conform import conform_history
from launchpulse.operators.features import latest_attributes, launch_features
from launchpulse.plans.collection_jobs import append_to_history
from launchpulse.sources.tables import read_table


def _folder():
    return tempfile.mkdtemp(prefix="stored-test-")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_conformed_history_keeps_release_dates(spark, sf001):
    raw = read_table(spark, sf001, "snapshot_history")
    once = conform_history(raw)
    assert _rows(conform_history(once).select("seq", "release_date")) == _rows(once.select("seq", "release_date"))
    expected = _rows(launch_features(raw))
    assert expected and _rows(launch_features(once)) == expected
    stored = append_to_history(spark, raw, os.path.join(_folder(), "history"))
    assert _rows(launch_features(stored)) == expected
    assert latest_attributes(stored).where("release_date is not null").count() > 0


def test_loads_of_one_minute_add_up(spark):
    table = os.path.join(_folder(), "history")
    one = history(spark, [{"app_id": 1, "timestamp": "2025-01-01 00:00:10", "player_count": 1}])
    two = history(spark, [{"app_id": 2, "timestamp": "2025-01-01 00:00:20", "player_count": 2}])
    for rows, load in ((one, "a"), (two, "b"), (one, "a"), (two, "b")):
        stored = append_to_history(spark, rows, table, load)
    assert sorted(r["app_id"] for r in stored.collect()) == [1, 2]
