"""Collection reports: latest-collection health, category mix, client statistics, catalog summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.functions.dates import parse_release_date, snapshot_key
from launchpulse.operators.conform import clean_history
from launchpulse.operators.features import launch_features, poll_order
from launchpulse.operators.quantiles import exact_quantiles
from launchpulse.operators.ranking import latest_snapshot
from launchpulse.operators.timeseries import retention_metrics, temporal_patterns, zscore_anomalies


def snapshot_health(history: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row for the latest collection: titles, total and mean players, most played title."""
    rows = latest_snapshot(history, as_of)
    rank = F.when(
        F.col("player_count").isNotNull(),
        F.struct(F.col("player_count"), (-F.col("app_id")).alias("neg_id"), F.col("seq")),
    )
    g = rows.agg(
        F.max(snapshot_key("timestamp")).alias("snapshot_key"),
        F.count("*").alias("games"),
        F.coalesce(F.sum("player_count"), F.lit(0)).alias("total_players"),
        F.avg("player_count").alias("mean_players"),
        F.max_by(F.struct("app_id", "name", "player_count"), rank).alias("top"),
    )
    return g.select(
        "snapshot_key",
        F.col("games").cast("bigint").alias("games"),
        F.col("total_players").cast("bigint").alias("total_players"),
        F.col("mean_players").cast("double").alias("mean_players"),
        F.col("top.app_id").alias("top_app_id"),
        F.col("top.name").alias("top_name"),
        F.col("top.player_count").alias("top_players"),
    )


def category_distribution(history: DataFrame, as_of: str | None = None) -> DataFrame:
    """Rows per non-NULL category in the latest collection."""
    rows = latest_snapshot(history, as_of)
    return rows.where(F.col("category").isNotNull()).groupBy("category").agg(F.count("*").alias("rows"))


def api_statistics(requests: DataFrame) -> DataFrame:
    """Per client platform: requests, failed attempts, error rate in percent, distinct cached keys."""
    g = requests.groupBy("platform").agg(
        F.count("*").alias("requests"),
        F.coalesce(F.sum("failed_attempts"), F.lit(0)).cast("bigint").alias("errors"),
        F.count_distinct("cached_key").alias("cached_keys"),
    )
    return g.select(
        "platform",
        "requests",
        "errors",
        F.when(F.col("requests") > 0, F.col("errors") / F.col("requests") * 100).otherwise(F.lit(0.0)).alias(
            "error_rate"
        ),
        "cached_keys",
    )


def catalog_summary(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Catalog rows per category, distinct ids overall, and the number of collections."""
    per_cat = catalog.groupBy("category").agg(F.count("*").alias("listed_ids"))
    distinct_ids = catalog.agg(F.count_distinct("app_id").alias("distinct_ids_total"))
    h = clean_history(history, ["app_id", "timestamp"])
    collections = h.agg(F.count_distinct(snapshot_key("timestamp")).alias("collections_total"))
    # Both right sides are single rows: bounded broadcasts.
    return per_cat.crossJoin(F.broadcast(distinct_ids)).crossJoin(F.broadcast(collections)).select(
        "category", "listed_ids", "distinct_ids_total", "collections_total"
    )


def collection_report(
    catalog: DataFrame, history: DataFrame, requests: DataFrame, report_time: str, as_of: str | None = None
) -> DataFrame:
    """One long table (section, metric, label, value) of the collection's state."""
    ts = F.to_timestamp(F.lit(report_time))
    cs = catalog_summary(catalog, history)
    parts = [
        cs.select(F.lit("catalog").alias("section"), F.lit("listed_ids").alias("metric"),
                  F.col("category").alias("label"), F.col("listed_ids").cast("double").alias("value")),
        cs.limit(1).select(F.lit("catalog"), F.lit("distinct_ids"), F.lit(None).cast("string"),
                           F.col("distinct_ids_total").cast("double")),
        cs.limit(1).select(F.lit("catalog"), F.lit("collections"), F.lit(None).cast("string"),
                           F.col("collections_total").cast("double")),
    ]
    api = api_statistics(requests).where(F.col("platform") == "steam")
    for m in ("requests", "errors", "error_rate", "cached_keys"):
        parts.append(api.select(F.lit("api"), F.lit(m), F.lit("steam"), F.col(m).cast("double")))
    health = snapshot_health(history, as_of)
    for m in ("games", "total_players", "mean_players"):
        parts.append(health.select(F.lit("health"), F.lit(m), F.lit(None).cast("string"), F.col(m).cast("double")))
    parts.append(health.select(F.lit("health"), F.lit("top_players"), F.col("top_name"),
                               F.col("top_players").cast("double")))
    dist = category_distribution(history, as_of)
    parts.append(dist.select(F.lit("categories"), F.lit("rows"), F.col("category"), F.col("rows").cast("double")))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.select(ts.alias("report_time"), "section", "metric", "label", "value")


def game_health_report(history: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per title with 2+ polls: retention, daily trend and seasonality, spike and drop counts."""
    ret = retention_metrics(history).select("app_id", "retention_percentage", "peak_retention_percentage")
    tp = temporal_patterns(history, "D").select("app_id", "trend_slope", "seasonal_strength")
    an = zscore_anomalies(history, threshold).groupBy("app_id").agg(
        F.count_if(F.col("type") == "spike").alias("spikes"), F.count_if(F.col("type") == "drop").alias("drops")
    )
    return ret.join(tp, "app_id", "left").join(an, "app_id", "left").select(
        "app_id",
        "retention_percentage",
        "peak_retention_percentage",
        "trend_slope",
        "seasonal_strength",
        F.coalesce(F.col("spikes"), F.lit(0)).cast("bigint").alias("spikes"),
        F.coalesce(F.col("drops"), F.lit(0)).cast("bigint").alias("drops"),
    )


def launch_cohorts(history: DataFrame) -> DataFrame:
    """Dated titles grouped by release month: cohort size, mean launch audience and mean retention.

    Launch figures come from the launch features (peak over the first week, mean over the first
    30 days); retention is the title's latest poll as a share of its first and of its peak, over
    the whole history. Both inputs hold one row per title, so the join never fans out, and the
    month grouping combines partial aggregates before its exchange.
    """
    feats = launch_features(history).select(
        "app_id",
        F.trunc(F.to_date("release_date"), "month").alias("release_month"),
        "steam_peak_players_7d",
        "steam_avg_players_30d",
        "twitch_peak_viewers_7d",
    )
    ret = retention_metrics(history).select("app_id", "retention_percentage", "peak_retention_percentage")
    return (
        feats.join(ret, "app_id", "left")
        .groupBy("release_month")
        .agg(
            F.count("*").alias("titles"),
            F.avg("steam_peak_players_7d").alias("mean_peak_players_7d"),
            F.avg("steam_avg_players_30d").alias("mean_avg_players_30d"),
            F.avg("twitch_peak_viewers_7d").alias("mean_twitch_peak_viewers_7d"),
            F.count("retention_percentage").alias("titles_with_retention"),
            F.avg("retention_percentage").alias("mean_retention_percentage"),
            F.avg("peak_retention_percentage").alias("mean_peak_retention_percentage"),
        )
        .select(
            "release_month",
            F.col("titles").cast("bigint").alias("titles"),
            F.col("mean_peak_players_7d").cast("double").alias("mean_peak_players_7d"),
            F.col("mean_avg_players_30d").cast("double").alias("mean_avg_players_30d"),
            F.col("mean_twitch_peak_viewers_7d").cast("double").alias("mean_twitch_peak_viewers_7d"),
            F.col("titles_with_retention").cast("bigint").alias("titles_with_retention"),
            F.col("mean_retention_percentage").cast("double").alias("mean_retention_percentage"),
            F.col("mean_peak_retention_percentage").cast("double").alias("mean_peak_retention_percentage"),
        )
    )


def launch_curve(history: DataFrame, max_days: int = 30) -> DataFrame:
    """Player count by whole days since release (0 to ``max_days``) over every dated title.

    A title's release date is its latest parsed one, taken from a per-title aggregate (one row per
    title); the join back to the polls never fans out, and AQE may broadcast that side once its
    measured size is small or split the hot title's partition. Per day: titles seen, polls, polls
    with a player count, mean and exact median (linear interpolation) of the player count. The
    median brackets each day's rank with a sketch, so a day holding most polls is never sorted whole.
    Release dates that follow a poll give negative days and fall outside the curve.
    """
    rows = clean_history(history, ["app_id", "timestamp", "seq", "release_date", "player_count"]).withColumn(
        "release_ts", parse_release_date(F.col("release_date"))
    )
    release = rows.groupBy("app_id").agg(
        F.max_by("release_ts", F.when(F.col("release_ts").isNotNull(), poll_order())).alias("release_ts")
    ).where(F.col("release_ts").isNotNull())
    days = F.datediff(F.to_date("timestamp"), F.to_date("release_ts"))
    # Only the launch window's polls (titles x days, not the whole history) are kept; the counts and
    # the median's passes read them from the cache instead of scanning the history again.
    polls = (
        rows.select("app_id", "timestamp", "player_count")
        .join(release, "app_id")
        .select("app_id", days.alias("days_since_release"), "player_count")
        .where(F.col("days_since_release").between(0, int(max_days)))
        .cache()
    )
    per_day = (
        polls.groupBy("days_since_release", "app_id")
        .agg(F.count("*").alias("p"), F.count("player_count").alias("n"), F.sum("player_count").alias("s"))
        .groupBy("days_since_release")
        .agg(
            F.count("*").alias("titles"),
            F.sum("p").alias("polls"),
            F.sum("n").alias("player_polls"),
            F.try_divide(F.sum("s").cast("double"), F.sum("n")).alias("mean_player_count"),
        )
    )
    median = exact_quantiles(polls, ["days_since_release"], "player_count", [0.5], ["median_player_count"])
    return per_day.join(median.drop("n"), "days_since_release", "left").select(
        F.col("days_since_release").cast("int").alias("days_since_release"),
        F.col("titles").cast("bigint").alias("titles"),
        F.col("polls").cast("bigint").alias("polls"),
        F.col("player_polls").cast("bigint").alias("player_polls"),
        F.col("mean_player_count").cast("double").alias("mean_player_count"),
        F.col("median_player_count").cast("double").alias("median_player_count"),
    )
