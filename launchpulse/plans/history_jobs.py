"""Jobs over the landed snapshot history table.

Each job takes the session and the folder holding the landed tables, runs
one operator with its default parameters and returns the result lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.functions.dates import parse_release_date
from launchpulse.functions.labels import compact_number_label
from launchpulse.operators import catalog as cat
from launchpulse.operators import changes, conform, features, gaps, lead_times, lookups, profiling, ranking, reports, similar, timeseries
from launchpulse.operators.approx import approx_active_titles, approx_category_quantiles
from launchpulse.session import use_utc, work_dir
from launchpulse.sources.tables import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "snapshot_history")


def conform_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_history(_history(spark, tables_dir))


def launch_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.launch_features(_history(spark, tables_dir))


def latest_attributes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.latest_attributes(_history(spark, tables_dir))


def fill_numeric_zero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.fill_numeric_zero(features.launch_features(_history(spark, tables_dir)))


def parse_release_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = _history(spark, tables_dir).select("release_date").where(F.col("release_date").isNotNull()).distinct()
    return texts.select("release_date", parse_release_date("release_date").alias("release_ts"))


def filter_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = conform.clean_history(_history(spark, tables_dir), ["app_id", "category", "timestamp", "player_count", "seq"])
    return conform.filter_history(h, "2025-03-01", "2025-06-30", ["trending", "declining"])


def chronological_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.chronological_history(_history(spark, tables_dir))


def history_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.history_extent(_history(spark, tables_dir))


def snapshot_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.snapshot_keys(_history(spark, tables_dir))


def retention_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.retention_metrics(_history(spark, tables_dir))


def resample_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.resample_mean(_history(spark, tables_dir), "D")


def trend_slope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.trend_slope(_history(spark, tables_dir), "D")


def weekly_seasonality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.weekly_seasonality(_history(spark, tables_dir))


def temporal_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.temporal_patterns(_history(spark, tables_dir), "D")


def zscore_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.zscore_anomalies(_history(spark, tables_dir), 3.0)


def top_games_by_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_games_by_mean(_history(spark, tables_dir), 5)


def top_game_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_game_series(_history(spark, tables_dir), n=5)


def latest_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.latest_snapshot(_history(spark, tables_dir))


def top_game_per_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_game_per_snapshot(_history(spark, tables_dir))


def game_health_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.game_health_report(_history(spark, tables_dir))


def launch_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.launch_cohorts(_history(spark, tables_dir))


def snapshot_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.snapshot_health(_history(spark, tables_dir))


def category_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_distribution(_history(spark, tables_dir))


def category_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.category_means(_history(spark, tables_dir), "player_count")


def category_box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.category_box_stats(_history(spark, tables_dir))


def category_box_stats_by_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.category_box_stats_by_week(_history(spark, tables_dir))


def category_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.category_density(_history(spark, tables_dir))


def describe_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_numeric(_history(spark, tables_dir))


def missing_value_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_value_profile(features.launch_features(_history(spark, tables_dir)))


def feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.feature_drift(_history(spark, tables_dir))


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = features.fill_numeric_zero(features.launch_features(_history(spark, tables_dir)))
    return profiling.correlation_matrix(filled)


def target_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = features.fill_numeric_zero(features.launch_features(_history(spark, tables_dir)))
    return profiling.target_correlations(profiling.correlation_matrix(filled), "steam_peak_players_7d")


def compact_number_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _history(spark, tables_dir)
    values = h.select(F.col("player_count").cast("double").alias("value")).union(
        h.select(F.col("reddit_subscribers").cast("double").alias("value"))
    ).where(F.col("value").isNotNull()).distinct()
    return values.select("value", compact_number_label("value", "auto").alias("label"))


def approx_category_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_category_quantiles(_history(spark, tables_dir))


def approx_active_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_active_titles(_history(spark, tables_dir))


def distinct_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.distinct_titles(_history(spark, tables_dir))


def _all_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.distinct_titles(_history(spark, tables_dir), keep_empty=True)


def clean_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.title_keys(_all_titles(spark, tables_dir)).select("name", "clean_name")


def subreddit_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.title_keys(_all_titles(spark, tables_dir)).select("name", "subreddit_key")


def twitter_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.title_keys(_all_titles(spark, tables_dir)).select("name", "twitter_query")


def youtube_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.title_keys(_all_titles(spark, tables_dir)).select("name", "youtube_query")


def resolve_platform_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    titles = cat.distinct_titles(_history(spark, tables_dir))
    return cat.resolve_platform_keys(titles, read_table(spark, tables_dir, "platform_overrides"))


def assign_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.polled_categories(_history(spark, tables_dir), read_table(spark, tables_dir, "game_catalog"))


def tracked_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return cat.tracked_ids(read_table(spark, tables_dir, "game_catalog"))


def catalog_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.catalog_summary(read_table(spark, tables_dir, "game_catalog"), _history(spark, tables_dir))


def api_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return reports.api_statistics(read_table(spark, tables_dir, "api_requests"))


def collection_report_job(spark: SparkSession, tables_dir: str, report_time: str = "2026-01-01 00:00:00") -> DataFrame:
    return reports.collection_report(
        read_table(spark, tables_dir, "game_catalog"),
        _history(spark, tables_dir),
        read_table(spark, tables_dir, "api_requests"),
        report_time,
    )


def launch_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.launch_curve(_history(spark, tables_dir))


def category_weekly_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.category_weekly_share(_history(spark, tables_dir))


def title_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.title_versions(_history(spark, tables_dir))


def store_catalog_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return changes.store_catalog_changes(*(read_table(spark, tables_dir, n) for n in ("store_app_lists", "game_catalog")))


def momentum_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.momentum_features(_history(spark, tables_dir))


def repair_platform_overrides_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.repair_platform_overrides(read_table(spark, tables_dir, "platform_overrides"), _history(spark, tables_dir))


def comparable_launches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar.comparable_launches(_history(spark, tables_dir))


def fill_history_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history with its gaps filled to the session's work folder, and return what was filled."""
    path = f"{work_dir(spark, 'filled-history')}/snapshot_history"
    gaps.fill_history_gaps(_history(spark, tables_dir)).write.parquet(path)
    return gaps.filled_gaps(spark.read.parquet(path))


def signal_lead_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_times.signal_lead_times(_history(spark, tables_dir))


def review_lookup_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return lookups.review_lookup_keys(*(read_table(spark, tables_dir, n) for n in ("api_responses", "platform_overrides")))
