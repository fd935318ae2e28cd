import gzip
import json
import os
import tempfile

import pytest
from helpers import history
from launchpulse.operators.features import launch_features
from launchpulse.sources import catalog_doc

FULL_HEADER = ("app_id,name,category,timestamp,player_count,twitch_viewer_count,google_trends_avg,reddit_subscribers,"
               "reddit_active_users,reddit_recent_posts,twitter_recent_count,youtube_total_views,youtube_avg_views,"
               "youtube_avg_likes,release_date,metacritic_score,genres,price,is_free,seq")


def _folder():
    return tempfile.mkdtemp(prefix="files-test-")


def _write(path, text, gz=False):
    data = text.encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if gz else data)


def _landing():
    d = _folder()
    _write(os.path.join(d, "steam_data_2025-01-01-00-00.csv"),
           FULL_HEADER + "\n"
           '1,"Star, Forge ""Deluxe""",trending,2025-01-01 00:00:05,10,,,,,,,,,,"Mar 1, 2025",80,"RPG,Action",$5,false,1\n'
           "2,Café,trending,2025-01-01 00:00:07,92.0,,,,,,,,,,,,,,,2\n")
    # Older layout: the detail columns are missing and the order differs.
    _write(os.path.join(d, "steam_data_2025-01-01-12-00.csv.gz"),
           "seq,app_id,name,category,timestamp,player_count\n3,1,Star Forge,trending,2025-01-01 12:00:00,20\n"
           "4,,Broken,trending,2025-01-01 12:00:00,5\n", gz=True)
    # Made-up damaged gzip file.
    with open(os.path.join(d, "steam_data_2025-01-02-00-00.csv.gz"), "wb") as fh:
        fh.write(b"\x1f\x8b\x08\x00garbage" * 10)
    _write(os.path.join(d, "other.csv"), FULL_HEADER + "\n9,Other,x,2025-01-01 00:00:00,1,,,,,,,,,,,,,,,9\n")
    return d


def test_catalog_document(spark):
    d = _folder()
    good = os.path.join(d, "cat.json")
    with open(good, "w") as fh:
        json.dump({"trending": [3, 1, 3], "declining": [2]}, fh)
    bad = os.path.join(d, "bad.json")
    with open(bad, "w") as fh:
        fh.write("{not json")
    default = catalog_doc.catalog_rows(spark, {"fallback": [9]})
    rows = sorted(tuple(r) for r in catalog_doc.scan_category_catalog(spark, good, default).collect())
    assert rows == [("declining", 2, 2), ("trending", 1, 1), ("trending", 1, 3), ("trending", 1, 3)]
    for path in (bad, os.path.join(d, "absent.json")):
        assert [tuple(r) for r in catalog_doc.scan_category_catalog(spark, path, default).collect()] == [("fallback", 1, 9)]
