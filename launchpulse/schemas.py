"""Declared schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# The canonical snapshot columns, in storage order, with their Spark types.
SNAPSHOT_COLUMNS: list[tuple[str, str]] = [
    ("app_id", "bigint"),
    ("name", "string"),
    ("category", "string"),
    ("timestamp", "timestamp"),
    ("player_count", "bigint"),
    ("twitch_viewer_count", "bigint"),
    ("google_trends_avg", "double"),
    ("reddit_subscribers", "bigint"),
    ("reddit_active_users", "bigint"),
    ("reddit_recent_posts", "bigint"),
    ("twitter_recent_count", "bigint"),
    ("youtube_total_views", "bigint"),
    ("youtube_avg_views", "double"),
    ("youtube_avg_likes", "double"),
    ("release_date", "string"),
    ("metacritic_score", "double"),
    ("genres", "string"),
    ("price", "string"),
    ("is_free", "boolean"),
]

SNAPSHOT_NAMES = [n for n, _ in SNAPSHOT_COLUMNS]

# Detail columns that older snapshot files may lack.
DETAIL_COLUMNS = ["release_date", "metacritic_score", "genres", "price", "is_free"]

# Numeric metrics polled for every title.
METRIC_COLUMNS = [
    "player_count",
    "twitch_viewer_count",
    "google_trends_avg",
    "reddit_subscribers",
    "reddit_active_users",
    "reddit_recent_posts",
    "twitter_recent_count",
    "youtube_total_views",
    "youtube_avg_views",
    "youtube_avg_likes",
    "metacritic_score",
]


def history_columns() -> list[tuple[str, str]]:
    """Conformed history: canonical columns, release date parsed, plus ``seq``."""
    cols = [(n, "timestamp" if n == "release_date" else t) for n, t in SNAPSHOT_COLUMNS]
    return cols + [("seq", "bigint")]


def feature_columns(peak_days: int = 7, avg_days: int = 30) -> list[tuple[str, str]]:
    """Launch feature table; the post-launch suffixes follow the window lengths."""
    return [
        ("app_id", "bigint"),
        ("game_name", "string"),
        ("release_date", "timestamp"),
        ("metacritic_score", "double"),
        ("google_trends_avg_pre", "double"),
        ("reddit_posts_avg_pre", "double"),
        ("twitter_count_avg_pre", "double"),
        ("reddit_subs_pre", "bigint"),
        ("reddit_active_pre", "bigint"),
        (f"steam_peak_players_{peak_days}d", "bigint"),
        (f"twitch_peak_viewers_{peak_days}d", "bigint"),
        (f"steam_avg_players_{avg_days}d", "double"),
        (f"twitch_avg_viewers_{avg_days}d", "double"),
    ]


def struct_of(columns: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, _parse_datatype_string(t), True) for n, t in columns])


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in columns)
