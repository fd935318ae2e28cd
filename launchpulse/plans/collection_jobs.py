"""Jobs over the landed API responses: decoding, platform signals and snapshot assembly."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.functions.dates import snapshot_key
from launchpulse.operators import signals as sg
from launchpulse.operators.conform import KEY_COLUMNS, conform_history
from launchpulse.schemas import SNAPSHOT_NAMES
from launchpulse.session import folders_listed_together, tasks_kept_apart, use_utc, work_dir
from launchpulse.sources import payloads as pl
from launchpulse.sources.history_table import read_history_table, write_load
from launchpulse.sources.tables import read_table

LAST_ID = (1 << 63) - 1


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "api_responses")


def steam_app_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    pages = read_table(spark, tables_dir, "store_app_lists").withColumn("source", F.lit("steam_app_list"))
    return pl.steam_app_list(pages)


def steam_app_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.steam_app_details(_responses(spark, tables_dir))


def genre_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.genre_lists(_responses(spark, tables_dir))


def steam_player_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.steam_player_counts(_responses(spark, tables_dir))


def twitch_game_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.twitch_game_ids(_responses(spark, tables_dir))


def twitch_streams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.twitch_streams(_responses(spark, tables_dir), 100)


def twitch_viewership_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.twitch_viewership(_responses(spark, tables_dir))


def trends_interest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.trends_interest(_responses(spark, tables_dir))


def trends_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.trends_average(_responses(spark, tables_dir))


def reddit_communities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.reddit_communities(_responses(spark, tables_dir))


def reddit_recent_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.reddit_recent_posts(_responses(spark, tables_dir), "week")


def twitter_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.twitter_counts(_responses(spark, tables_dir))


def youtube_search_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.youtube_search_hits(_responses(spark, tables_dir), 5)


def youtube_video_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.youtube_video_stats(_responses(spark, tables_dir), 5)


def youtube_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.youtube_engagement(_responses(spark, tables_dir), 5)


def lookback_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.lookback_bounds(_responses(spark, tables_dir), "week", 1440)


def external_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.external_signals(_responses(spark, tables_dir), read_table(spark, tables_dir, "platform_overrides"))


def attach_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.attach_details(_responses(spark, tables_dir))


def attach_twitch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _responses(spark, tables_dir)
    return sg.attach_twitch(sg.attach_details(r), r, read_table(spark, tables_dir, "platform_overrides"))


def attach_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _responses(spark, tables_dir)
    ov = read_table(spark, tables_dir, "platform_overrides")
    return sg.attach_signals(sg.attach_details(r), sg.external_signals(r, ov))


def write_snapshots(snapshots: DataFrame, table_dir: str) -> None:
    """Store snapshot rows partitioned by minute key, replacing only the collections written.

    Rerunning a collection rewrites its own partition, so the table never holds
    a collection twice.
    """
    with tasks_kept_apart(snapshots.sparkSession):
        (
            snapshots.withColumn("snapshot_key", snapshot_key("timestamp")).hint("rebalance", "snapshot_key")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_key")
            .parquet(table_dir)
        )


def read_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    with folders_listed_together(spark):
        return spark.read.parquet(table_dir).select(*SNAPSHOT_NAMES)


def append_to_history(
    spark: SparkSession, snapshots: DataFrame, history_dir: str, load_id: str = "collections", daily: bool = False
) -> DataFrame:
    """Add assembled snapshots to a conformed history table.

    A title that is collected again at the same time replaces its earlier row of the same ``load_id``; all other rows stay.
    Collected rows have no row id of a source; they get the highest, so that among polls of one time they come last.
    """
    rows = conform_history(snapshots).withColumns({"seq": F.coalesce("seq", F.lit(LAST_ID)), "load_id": F.lit(load_id)})
    write_load(rows, history_dir, ["load_id", *KEY_COLUMNS], daily=daily)
    return read_history_table(spark, history_dir)


def build_snapshot_job(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Assemble every collection's snapshot, store it by minute key, add it to the history and return the stored rows.

    ``history_dir`` is the history table to extend; by default a new one is begun in the session's work folder.
    """
    snaps = sg.build_snapshot(
        _responses(spark, tables_dir),
        read_table(spark, tables_dir, "game_catalog"),
        read_table(spark, tables_dir, "platform_overrides"),
    )
    work = work_dir(spark, "snapshots")
    table = os.path.join(work, "snapshots")
    write_snapshots(snaps, table)
    stored = read_snapshots(spark, table)
    append_to_history(spark, stored, history_dir or os.path.join(work, "history"))
    return stored
