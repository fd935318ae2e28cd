"""Per-title time-series analytics: retention, period means, trend, seasonality, anomalies.

Every statistic is a grouped aggregation that Spark combines map-side, so a
title with a very large share of the polls is reduced before any exchange.
Anomaly detection joins per-title statistics back to the polls rather than
using a window over each title, so no task has to hold a whole title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.functions.dates import bin_label, bin_step_sequence
from launchpulse.operators.conform import clean_history
from launchpulse.operators.features import poll_order


def retention_metrics(history: DataFrame, player_col: str = "player_count") -> DataFrame:
    """First, latest and peak count per title with at least two polls; latest as % of first and of peak."""
    h = clean_history(history, ["app_id", "name", "timestamp", "seq", player_col])
    g = h.groupBy("app_id").agg(
        F.min_by("name", poll_order()).alias("name"),
        F.min_by(player_col, poll_order()).alias("first_player_count"),
        F.max_by(player_col, poll_order()).alias("latest_player_count"),
        F.max(player_col).alias("peak_player_count"),
        F.count("*").alias("data_points"),
    ).where(F.col("data_points") >= 2)
    first, latest, peak = F.col("first_player_count"), F.col("latest_player_count"), F.col("peak_player_count")
    positive = first.isNotNull() & (first > 0)
    return g.select(
        "app_id",
        "name",
        first.cast("bigint").alias("first_player_count"),
        latest.cast("bigint").alias("latest_player_count"),
        peak.cast("bigint").alias("peak_player_count"),
        F.when(positive, latest / first * 100).otherwise(F.lit(0.0)).alias("retention_percentage"),
        F.when(positive, latest / peak * 100).otherwise(F.lit(0.0)).alias("peak_retention_percentage"),
        F.col("data_points").cast("bigint").alias("data_points"),
    )


def period_means(
    history: DataFrame, freq: str = "D", player_col: str = "player_count", with_first_name: bool = False
) -> DataFrame:
    """Populated bins: mean of non-NULL values and row count per (app_id, bin).

    With ``with_first_name`` each bin also carries the name and order of its
    earliest poll, so a title's first name comes from the same scan.
    """
    cols = ["app_id", "timestamp", player_col] + (["name", "seq"] if with_first_name else [])
    h = clean_history(history, cols)
    aggs = [F.avg(player_col).alias("mean_players"), F.count("*").alias("rows")]
    if with_first_name:
        aggs += [F.min_by("name", poll_order()).alias("first_name"), F.min(poll_order()).alias("first_ord")]
    return h.groupBy("app_id", bin_label("timestamp", freq).alias("bin")).agg(*aggs)


def resample_mean(history: DataFrame, freq: str = "D", player_col: str = "player_count") -> DataFrame:
    """Mean per title per bin, every bin from the first to the last populated one; empty bins NULL."""
    bins = period_means(history, freq, player_col)
    spans = bins.groupBy("app_id").agg(F.min("bin").alias("first"), F.max("bin").alias("last"))
    grid = spans.select("app_id", F.explode(bin_step_sequence(F.col("first"), F.col("last"), freq)).alias("bin"))
    out = grid.join(bins, ["app_id", "bin"], "left")
    return out.select(
        "app_id",
        "bin",
        F.col("mean_players").cast("double").alias("mean_players"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def _bin_summary(bins: DataFrame) -> DataFrame:
    """Per title: raw row count, first and last bin with their means, and spread of bin means."""
    return bins.groupBy("app_id").agg(
        F.sum("rows").alias("raw_rows"),
        F.min("bin").alias("first_bin"),
        F.max("bin").alias("last_bin"),
        F.min_by("mean_players", "bin").alias("first_mean"),
        F.max_by("mean_players", "bin").alias("last_mean"),
        F.avg("mean_players").alias("average_player_count"),
        F.stddev_samp("mean_players").alias("std_dev"),
    )


def _slope(s: DataFrame):
    days = F.datediff(F.col("last_bin"), F.col("first_bin"))
    return F.when(F.col("first_mean").isNull() | F.col("last_mean").isNull(), F.lit(None).cast("double")).when(
        days == 0, F.lit(0.0)
    ).otherwise((F.col("last_mean") - F.col("first_mean")) / days)


def trend_slope(history: DataFrame, freq: str = "D", min_rows: int = 7, player_col: str = "player_count") -> DataFrame:
    """Last bin mean minus first bin mean, per day between their labels; not a regression."""
    s = _bin_summary(period_means(history, freq, player_col)).where(F.col("raw_rows") >= min_rows)
    return s.select("app_id", _slope(s).alias("trend_slope"))


def _seasonality(daily: DataFrame) -> DataFrame:
    """Relative spread of weekday averages of daily means, per title (daily bins in)."""
    weekday = daily.where(F.col("mean_players").isNotNull()).groupBy(
        "app_id", F.dayofweek("bin").alias("wd")
    ).agg(F.avg("mean_players").alias("wd_mean"))
    return weekday.groupBy("app_id").agg(
        F.try_divide(F.stddev_samp("wd_mean"), F.nullif(F.avg("wd_mean"), F.lit(0.0))).alias("_strength")
    )


def weekly_seasonality(
    history: DataFrame, min_rows: int = 7, min_span_days: int = 14, player_col: str = "player_count"
) -> DataFrame:
    """Std of weekday means over their mean; 0 when daily bins span under ``min_span_days``."""
    daily = period_means(history, "D", player_col)
    s = _bin_summary(daily).where(F.col("raw_rows") >= min_rows)
    strength = _seasonality(daily)
    return _with_strength(s, strength, min_span_days).select("app_id", "seasonal_strength")


def _with_strength(summary: DataFrame, strength: DataFrame, min_span_days: int) -> DataFrame:
    span = F.datediff(F.col("last_bin"), F.col("first_bin")) + 1
    return summary.join(strength, "app_id", "left").withColumn(
        "seasonal_strength",
        F.when(span >= min_span_days, F.col("_strength")).otherwise(F.lit(0.0)).cast("double"),
    )


def temporal_patterns(
    history: DataFrame, freq: str = "D", min_rows: int = 7, min_span_days: int = 14, player_col: str = "player_count"
) -> DataFrame:
    """Trend slope, weekly seasonality (daily only) and mean, deviation and variation of bin means."""
    bins = period_means(history, freq, player_col, with_first_name=True)
    s = _bin_summary(bins).where(F.col("raw_rows") >= min_rows)
    names = bins.groupBy("app_id").agg(F.min_by("first_name", "first_ord").alias("name"))
    if freq == "D":
        s = _with_strength(s, _seasonality(bins), min_span_days)
    else:
        s = s.withColumn("seasonal_strength", F.lit(0.0))
    mean, std = F.col("average_player_count"), F.col("std_dev")
    cv = F.when(mean > 0, std / mean).otherwise(F.lit(0.0))
    return s.join(names, "app_id", "left").select(
        "app_id",
        "name",
        _slope(s).alias("trend_slope"),
        F.col("seasonal_strength").cast("double").alias("seasonal_strength"),
        mean.cast("double").alias("average_player_count"),
        std.cast("double").alias("std_dev"),
        cv.alias("coefficient_of_variation"),
    )


def zscore_anomalies(
    history: DataFrame, threshold: float = 3.0, min_rows: int = 3, player_col: str = "player_count"
) -> DataFrame:
    """Polls more than ``threshold`` sample deviations from their title's mean: ``spike`` or ``drop``."""
    h = clean_history(history, ["app_id", "name", "timestamp", player_col])
    stats = h.groupBy("app_id").agg(
        F.count("*").alias("_n"), F.avg(player_col).alias("_mean"), F.stddev_samp(player_col).alias("_sd")
    ).where((F.col("_n") >= min_rows) & (F.col("_sd") > 0))
    z = (F.col(player_col) - F.col("_mean")) / F.col("_sd")
    out = h.join(stats, "app_id").withColumn("z_score", z).where(F.abs(F.col("z_score")) > F.lit(float(threshold)))
    return out.select(
        "app_id",
        "name",
        "timestamp",
        F.col(player_col).cast("bigint").alias("player_count"),
        F.col("z_score").cast("double").alias("z_score"),
        F.when(F.col("z_score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("type"),
    )
