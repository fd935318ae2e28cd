"""Release-window launch features.

For every dated title the feature table holds pre-release interest and
community signals and the post-launch audience, from three windows around its
release date ``R`` (the last parseable release date in its history):
pre ``[R-p, R)``, peak ``[R, R+k)`` and average ``[R, R+a)``.

Release dates parse to midnight, so every window is a set of whole days.  The
job therefore first rolls the history up to one row per title and day with
mergeable partial aggregates (sums, counts, maxima and last-by-order values).
That ``groupBy`` combines map-side, so a title holding a large share of all
rows never lands whole in one task, and the rolled-up table has at most one
row per title per day.  A window over each title's days finds ``R``; the final
conditional aggregation reuses the window's partitioning, so the plan has one
exchange of the (much smaller) daily table after the map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from launchpulse.operators.conform import clean_history
from launchpulse.functions.dates import parse_release_date
from launchpulse.schemas import feature_columns

def poll_order():
    """Order of a title's polls: by time, then by the source's row id."""
    return F.struct(F.col("timestamp"), F.col("seq"))

ROLLUP_INPUT = [
    "app_id",
    "timestamp",
    "seq",
    "name",
    "release_date",
    "metacritic_score",
    "google_trends_avg",
    "reddit_recent_posts",
    "twitter_recent_count",
    "reddit_subscribers",
    "reddit_active_users",
    "player_count",
    "twitch_viewer_count",
]

BY_TITLE = ("app_id",)

# Columns whose mean over a window is reported, and their partial names.
_MEANS = {"google_trends_avg": "trends", "reddit_recent_posts": "posts", "twitter_recent_count": "tweets",
          "player_count": "players", "twitch_viewer_count": "viewers"}
# Columns whose last non-NULL value is reported.
_LASTS = {"name": "name", "release_ts": "rel", "metacritic_score": "score",
          "reddit_subscribers": "subs", "reddit_active_users": "active"}
# Columns whose maximum is reported.
_MAXES = {"player_count": "players", "twitch_viewer_count": "viewers"}


def _last_nonnull(c: str) -> tuple[Column, Column]:
    """Value and order of the last non-NULL ``c`` by (timestamp, seq)."""
    key = F.when(F.col(c).isNotNull(), poll_order())
    return F.max_by(F.col(c), key), F.max(key)


def partial_sums(means: dict[str, str] = _MEANS, maxes: dict[str, str] = _MAXES, lasts: dict[str, str] = _LASTS) -> list[Column]:
    """Mergeable aggregates of polls; each column goes with its short name."""
    aggs = [F.count("*").alias("rows")]
    for c, p in means.items():
        aggs += [F.sum(c).alias(f"{p}_sum"), F.count(c).alias(f"{p}_n")]
    for c, p in maxes.items():
        aggs.append(F.max(c).alias(f"{p}_max"))
    for c, p in lasts.items():
        v, o = _last_nonnull(c)
        aggs += [v.alias(f"{p}_last"), o.alias(f"{p}_ord")]
    return aggs


def daily_partials_from_rows(
    rows: DataFrame, means: dict[str, str] = _MEANS, maxes: dict[str, str] = _MAXES, lasts: dict[str, str] = _LASTS,
    keys: Sequence[str] = BY_TITLE,
) -> DataFrame:
    """Mergeable partials per key and day, by default of every launch-feature input; each column goes with its short name."""
    rows = rows.withColumn("release_ts", parse_release_date(F.col("release_date"))).withColumn(
        "day", F.to_date("timestamp")
    )
    return rows.groupBy(*keys, "day").agg(*partial_sums(means, maxes, lasts))


def daily_partials(history: DataFrame) -> DataFrame:
    """Clean raw history (id and time present) and roll it up to title-days."""
    return daily_partials_from_rows(clean_history(history, ROLLUP_INPUT))


def merge_daily_partials(parts: DataFrame, keys: Sequence[str] = BY_TITLE) -> DataFrame:
    """Combine partial rows that share key and day, e.g. from several landed batches."""
    aggs = [F.sum("rows").alias("rows")]
    for p in _MEANS.values():
        aggs += [F.sum(f"{p}_sum").alias(f"{p}_sum"), F.sum(f"{p}_n").alias(f"{p}_n")]
    for p in _MAXES.values():
        aggs.append(F.max(f"{p}_max").alias(f"{p}_max"))
    for p in _LASTS.values():
        aggs += [F.max_by(f"{p}_last", f"{p}_ord").alias(f"{p}_last"), F.max(f"{p}_ord").alias(f"{p}_ord")]
    return parts.groupBy(*keys, "day").agg(*aggs)


def _last_over(p: str, cond: Column | None = None) -> Column:
    key = F.col(f"{p}_ord") if cond is None else F.when(cond, F.col(f"{p}_ord"))
    return F.max_by(F.col(f"{p}_last"), key)


def _mean_over(p: str, cond: Column) -> Column:
    return F.try_divide(F.sum(F.when(cond, F.col(f"{p}_sum"))), F.sum(F.when(cond, F.col(f"{p}_n"))))


def _with_release(daily: DataFrame, keys: Sequence[str] = BY_TITLE) -> DataFrame:
    """Daily partials of dated titles with ``_R``, the last parseable release date."""
    release = F.max_by(F.col("rel_last"), F.col("rel_ord")).over(Window.partitionBy(*keys))
    return daily.withColumn("_R", release).where(F.col("_R").isNotNull())


def features_from_daily(
    daily: DataFrame, pre_release_days: int = 30, post_launch_days_peak: int = 7, post_launch_days_avg: int = 30,
    keys: Sequence[str] = BY_TITLE,
) -> DataFrame:
    """Launch features of every dated title from its per-day partials; ``keys`` may add columns that tell views apart."""
    p, k, a = int(pre_release_days), int(post_launch_days_peak), int(post_launch_days_avg)
    with_r = _with_release(daily, keys)
    r_day = F.to_date(F.col("_R"))
    d = F.col("day")
    in_pre = (d >= F.date_sub(r_day, p)) & (d < r_day)
    in_peak = (d >= r_day) & (d < F.date_add(r_day, k))
    in_avg = (d >= r_day) & (d < F.date_add(r_day, a))
    out = with_r.groupBy(*keys).agg(
        _last_over("name").alias("_name"),
        F.first("_R").alias("release_date"),
        _last_over("score").alias("metacritic_score"),
        _mean_over("trends", in_pre).alias("google_trends_avg_pre"),
        _mean_over("posts", in_pre).alias("reddit_posts_avg_pre"),
        _mean_over("tweets", in_pre).alias("twitter_count_avg_pre"),
        _last_over("subs", in_pre).alias("reddit_subs_pre"),
        _last_over("active", in_pre).alias("reddit_active_pre"),
        F.max(F.when(in_peak, F.col("players_max"))).alias(f"steam_peak_players_{k}d"),
        F.max(F.when(in_peak, F.col("viewers_max"))).alias(f"twitch_peak_viewers_{k}d"),
        _mean_over("players", in_avg).alias(f"steam_avg_players_{a}d"),
        _mean_over("viewers", in_avg).alias(f"twitch_avg_viewers_{a}d"),
    )
    out = out.withColumn("game_name", F.coalesce(F.col("_name"), _unknown_name()))
    return out.select(*(c for c in keys if c != "app_id"), *[F.col(n).cast(t).alias(n) for n, t in feature_columns(k, a)])


def _unknown_name() -> Column:
    return F.concat(F.lit("Unknown Game (ID: "), F.col("app_id").cast("string"), F.lit(")"))


def launch_features(
    history: DataFrame, pre_release_days: int = 30, post_launch_days_peak: int = 7, post_launch_days_avg: int = 30
) -> DataFrame:
    """Flagship: one row per dated title with pre-release and post-launch window metrics."""
    return features_from_daily(
        daily_partials(history), pre_release_days, post_launch_days_peak, post_launch_days_avg
    )


def momentum_features(history: DataFrame, pre_release_days: int = 30) -> DataFrame:
    """Video figures before release, and growth of interest in the last week before it, of every dated title.

    Growth is the mean of the last seven days before release divided by that of the seven days before them; NULL where either
    week has no value or the earlier mean is 0.
    """
    means = {"youtube_avg_likes": "likes", "google_trends_avg": "trends", "reddit_recent_posts": "posts",
             "reddit_subscribers": "subs", "twitter_recent_count": "tweets"}
    rows = clean_history(history, ["app_id", "timestamp", "seq", "release_date", "youtube_total_views", *means])
    daily = _with_release(daily_partials_from_rows(rows, means, {}, {"release_ts": "rel", "youtube_total_views": "views"}))
    before = F.datediff(F.col("_R"), F.col("day"))
    pre, last, earlier = (before > 0) & (before <= int(pre_release_days)), before.between(1, 7), before.between(8, 14)
    growth = lambda p: F.try_divide(_mean_over(p, last), _mean_over(p, earlier))
    return daily.groupBy("app_id").agg(
        _last_over("views", pre).alias("youtube_total_views_pre"), _mean_over("likes", pre).alias("youtube_avg_likes_pre"),
        growth("trends").alias("trends_growth"), growth("posts").alias("reddit_posts_growth"),
        growth("subs").alias("reddit_subs_growth"), growth("tweets").alias("twitter_growth"))


def latest_attributes(history: DataFrame) -> DataFrame:
    """Last known name, release date and critic score per title, each taken independently."""
    daily = daily_partials(history)
    return daily.groupBy("app_id").agg(
        F.coalesce(_last_over("name"), _unknown_name()).alias("game_name"),
        _last_over("rel").cast("timestamp").alias("release_date"),
        _last_over("score").cast("double").alias("metacritic_score"),
    )


def fill_numeric_zero(features: DataFrame, keep: tuple[str, ...] = ("app_id",)) -> DataFrame:
    """Replace NULL with 0 in every numeric column except ``keep``, by declared type."""
    numeric = [f.name for f in features.schema.fields
               if f.dataType.typeName() in ("long", "integer", "double", "float", "short", "decimal")
               and f.name not in keep]
    return features.select(
        *[F.coalesce(F.col(c), F.lit(0).cast(features.schema[c].dataType)).alias(c) if c in numeric else F.col(c)
          for c in features.columns]
    )
