"""Streaming history ingest and per-collection summaries.

Landed snapshot rows arrive as Parquet files.  The ingest stream conforms and
cleans them and appends each micro-batch to the stored history as a load of its
own; the checkpoint and the load's name make every row land exactly once across
stops and restarts.

The summary stream covers 12-hour collection windows.  A row counts only if it
landed within a grace period after its window closed.  Each micro-batch stores
one partial row per window and title, and publishes the windows whose grace
period ended by landing time.  So one poll with a wrong date cannot close any
other window, and a replayed batch rewrites its own rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchpulse.operators.conform import conform_history
from launchpulse.schemas import SNAPSHOT_COLUMNS, ddl
from launchpulse.session import folders_listed_together, tasks_kept_apart
from launchpulse.sources.history_table import write_batch

LANDED_SCHEMA = ddl([(n, t) for n, t in SNAPSHOT_COLUMNS] + [("seq", "bigint"), ("landed_at", "timestamp")])

SUMMARY = ("window_start timestamp, window_end timestamp, rows bigint, games bigint, total_players bigint, top_app_id bigint, "
           "top_players bigint")
PARTIALS = ("window_start timestamp, window_end timestamp, app_id bigint, rows bigint, players bigint, peak bigint, "
            "closes timestamp, closes_on date")


def landed_rows(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_history_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append conformed landed rows to the stored history, which other loads may extend at the same time.

    Each micro-batch is a load of its own, named by the checkpoint and the batch.  The table knows the last one that it stored.
    """
    stream = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:16]

    def add(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint in the same place is a new query, whose batches are not the old ones.
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or stream
        write_batch(batch.withColumn("load_id", F.lit(f"stream {stream} {batch_id}")), table_dir, query, batch_id)

    writer = (
        conform_history(landed_rows(spark, landing_dir, max_files_per_trigger)).writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def title_partials(rows: DataFrame, window: str = "12 hours", grace: str = "24 hours") -> DataFrame:
    """Counted polls per window and title; rows without a time or title, and those that landed too late, don't count."""
    return (
        rows.where(F.col("timestamp").isNotNull() & F.col("app_id").isNotNull())
        .withColumn("w", F.window("timestamp", window))
        .where(F.col("landed_at") < F.col("w.end") + F.expr(f"INTERVAL {grace}"))
        .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "app_id")
        .agg(F.count("*").alias("rows"), F.sum("player_count").alias("players"), F.max("player_count").alias("peak"))
    )


def combine_partials(partials: DataFrame) -> DataFrame:
    """Per window: rows, distinct titles, total players and the title with the highest peak (ties to the lower id)."""
    window = ["window_start", "window_end"]
    titles = partials.groupBy(*window, "app_id").agg(
        F.sum("rows").alias("rows"), F.sum("players").alias("players"), F.max("peak").alias("peak"))
    return titles.groupBy(*window).agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("games"),
        F.sum("players").alias("total_players"),
        F.max_by("app_id", F.struct("peak", -F.col("app_id"))).alias("top_app_id"),
        F.max("peak").alias("top_players"),
    )


def collection_summary(rows: DataFrame, window: str = "12 hours", grace: str = "24 hours") -> DataFrame:
    """The summary of a whole table of landed rows."""
    return combine_partials(title_partials(rows, window, grace))


def _part(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """One of the summary's tables; an empty one before its first rows."""
    try:
        with folders_listed_together(spark):
            return spark.read.schema(schema).parquet(f"{out_dir}/{name}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _landed_until(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> dt.datetime:
    """Latest landing time of all rows up to a batch, or of all batches."""
    name = "clock" if batch_id is None else f"clock/batch_id={batch_id}"
    return _part(spark, out_dir, name, "landed timestamp").agg(F.max("landed")).first()[0] or dt.datetime(1970, 1, 1)


def _put(rows: DataFrame, out_dir: str, name: str, keys: list[str]) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(f"{out_dir}/{name}"))


def _closing(partials: DataFrame, after: dt.datetime, until: dt.datetime | None = None) -> DataFrame:
    """Summary of the windows that close in a span of landing time; only the folders of its days are read."""
    due = (F.col("closes") > after) & (F.col("closes_on") >= F.lit(after.date()))
    if until is not None:
        due = due & (F.col("closes") <= until) & (F.col("closes_on") <= F.lit(until.date()))
    return combine_partials(partials.where(due))


def start_collection_summary(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    grace: str = "24 hours",
) -> StreamingQuery:
    """Publish the summary of each window once, in the batch whose rows landed past the window's end and grace period.

    Counts of open windows are stored by the day on which they close, so a batch reads those of the windows that it closes and
    no older ones.  Folders of days that have passed are not read again and can be removed by the storage's retention rules.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("app_id", "timestamp", "player_count", "landed_at").persist()
        counts = title_partials(batch, grace=grace).withColumn("closes", F.col("window_end") + F.expr(f"INTERVAL {grace}"))
        counts = counts.withColumns({"closes_on": F.to_date("closes"), "batch_id": F.lit(batch_id)})
        # The counts of a day meet in one task, so that they make one file and not one for each task.
        with tasks_kept_apart(batch.sparkSession):
            _put(counts.hint("rebalance", "closes_on"), out_dir, "open", ["closes_on", "batch_id"])
        before = _landed_until(spark, out_dir, batch_id - 1)
        until = max(before, batch.agg(F.max("landed_at")).first()[0] or before)
        _put(spark.createDataFrame([(until, batch_id)], "landed timestamp, batch_id int"), out_dir, "clock", ["batch_id"])
        final = _closing(_part(spark, out_dir, "open", PARTIALS), before, until)
        _put(final.withColumn("batch_id", F.lit(batch_id)), out_dir, "windows", ["batch_id"])
        batch.unpersist()

    writer = (
        landed_rows(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_collection_summary(spark: SparkSession, out_dir: str, complete: bool = False) -> DataFrame:
    """One row per final window with at least one counted row.

    When the source has ended, ``complete`` adds the windows that were still open.
    """
    final = _part(spark, out_dir, "windows", SUMMARY).drop("batch_id")
    if not complete:
        return final
    return final.unionByName(_closing(_part(spark, out_dir, "open", PARTIALS), _landed_until(spark, out_dir)))
