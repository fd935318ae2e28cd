"""Live snapshot assembly as API responses land.

Each micro-batch first stores its raw responses, partitioned by collection
minute key and batch id, replacing only its own partitions (so a re-executed
batch rewrites the same files).  The collections the batch touched are then
rebuilt from all responses stored for them and written over their snapshot
partitions.  A collection whose responses arrive over several batches is
updated in place, and no (app_id, timestamp) is ever written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchpulse.functions.dates import snapshot_key
from launchpulse.operators.signals import build_snapshot
from launchpulse.session import folders_listed_together, tasks_kept_apart

RESPONSES_SCHEMA = "seq bigint, snapshot_ts timestamp, source string, request_key string, ok boolean, body string"


def _upsert_batch(catalog: DataFrame, overrides: DataFrame, raw_dir: str, out_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.withColumn("snapshot_key", snapshot_key("snapshot_ts")).withColumn(
            "batch_id", F.lit(int(batch_id))
        )
        # A collection's rows meet in one task, so that they make one file and not one for each task.
        with tasks_kept_apart(spark):
            (keyed.hint("rebalance", "snapshot_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("snapshot_key", "batch_id").parquet(raw_dir))
        # Minute keys of the collections in this batch: a few per batch.
        touched = [r["snapshot_key"] for r in keyed.select("snapshot_key").distinct().collect()]
        touched = [k for k in touched if k is not None]
        if not touched:
            return
        with folders_listed_together(spark):
            stored = spark.read.schema(RESPONSES_SCHEMA + ", snapshot_key string, batch_id int").parquet(raw_dir)
        responses = stored.where(F.col("snapshot_key").isin(touched) & (F.col("batch_id") <= int(batch_id)))
        snap = build_snapshot(responses.drop("snapshot_key", "batch_id"), catalog, overrides)
        with tasks_kept_apart(spark):
            (snap.withColumn("snapshot_key", snapshot_key("timestamp")).hint("rebalance", "snapshot_key")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("snapshot_key").parquet(out_dir))

    return run


def start_snapshot_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    catalog: DataFrame,
    overrides: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; the snapshot table is ``<state_dir>/snapshots``."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(landing_dir)
    raw_dir, out_dir = os.path.join(state_dir, "responses"), os.path.join(state_dir, "snapshots")
    writer = stream.writeStream.foreachBatch(_upsert_batch(catalog, overrides, raw_dir, out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_snapshots(spark: SparkSession, state_dir: str) -> DataFrame:
    from launchpulse.schemas import SNAPSHOT_NAMES

    with folders_listed_together(spark):
        return spark.read.parquet(os.path.join(state_dir, "snapshots")).select(*SNAPSHOT_NAMES)
