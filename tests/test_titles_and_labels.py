import pytest

from launchpulse.functions.labels import compact_number_label
from launchpulse.functions.dates import parse_release_date
from launchpulse.operators.catalog import assign_category, resolve_platform_keys, title_keys

CASES = [
    ("Star Forge™", "Star Forge", "starforge"),
    ("Star Forge: 2025 Edition", "Star Forge", "starforge2025edition"),
    ("Star Forge (2024)", "Star Forge", "starforge2024"),
    ("Star Forge: deluxe pack", "Star Forge", "starforgedeluxepack"),
    ("Star Forge Legacy", "Star Forge Legacy", "starforgelegacy"),
    ("Tunnel: 2033 Redux", "TunnelRedux", "tunnel2033redux"),
    ("Café 2077", "Café 2077", "café2077"),
    ("!!!", "!!!", None),
]


def test_title_keys(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in CASES], "name string")
    got = {r["name"]: (r["clean_name"], r["subreddit_key"], r["twitter_query"]) for r in title_keys(df).collect()}
    for name, clean, sub in CASES:
        assert got[name][0] == clean
        assert got[name][1] == sub
    assert got["Star Forge™"][2] == '"Star Forge™" OR #StarForge'
    assert got["!!!"][2] == '"!!!"'


def test_overrides_match_raw_title_exactly(spark):
    titles = spark.createDataFrame([("Star Forge",), ("Moon Rush",)], "name string")
    ov = spark.createDataFrame(
        [("Star Forge", None, "sf game", "", None, None), ("moon rush", "MR", None, None, None, None)],
        "name string, twitch_name string, google_trends_keyword string, reddit_subreddit string, "
        "twitter_query string, youtube_query string",
    )
    got = {r["name"]: r for r in resolve_platform_keys(titles, ov).collect()}
    assert got["Star Forge"]["google_trends_keyword"] == "sf game"
    assert got["Star Forge"]["reddit_subreddit"] == ""
    assert got["Star Forge"]["twitch_name"] == "Star Forge"
    assert got["Moon Rush"]["twitch_name"] == "Moon Rush"


def test_first_category(spark):
    ids = spark.createDataFrame([(1,), (2,)], "app_id bigint")
    cat = spark.createDataFrame([("new", 2, 1), ("trending", 1, 1), ("trending", 1, 1)],
                                "category string, category_rank int, app_id bigint")
    got = {r["app_id"]: r["category"] for r in assign_category(ids, cat).collect()}
    assert got == {1: "trending", 2: "uncategorized"}


@pytest.mark.parametrize("value,label", [(999, "999"), (1250, "1.2K"), (999999, "1000.0K"), (1500000, "1.5M"),
                                         (-5000, "-5000"), (2.5e9, "2.5B")])
def test_compact_labels(spark, value, label):
    df = spark.createDataFrame([(float(value),)], "v double")
    assert df.select(compact_number_label("v")).first()[0] == label


def test_release_date_layouts(spark):
    texts = ["Mar 1, 2025", "1 Mar, 2025", "March 1, 2025", "Mar 2025", "March 2025", "2025-03-01", " Mar 1, 2025 ",
             "Coming soon", "Q3 2025", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_release_date("t")).collect()]
    assert len({g for g in got[:7]}) == 1 and got[0] is not None
    assert got[7:] == [None, None, None]
