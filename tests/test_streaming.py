import datetime as dt
import glob
import os
import tempfile

from launchpulse.operators.conform import conform_history
from launchpulse.session import tasks_kept_apart
from launchpulse.sources.tables import read_table
from launchpulse.streaming import history_stream, snapshot_stream

LANDED = history_stream.LANDED_SCHEMA


def _rows():
    base = dt.datetime(2025, 3, 1, 0, 5)
    out = []
    seq = 0
    for c in range(6):  # six collections, 12 hours apart
        t = base + dt.timedelta(hours=12 * c)
        for app in (1, 2, 3):
            seq += 1
            out.append((app, f"T{app}", "trending", t, 100 * app + c, seq, t + dt.timedelta(minutes=5)))
    # A late row (lands 30 hours after its window closes) and a row without an id.
    late = base + dt.timedelta(hours=1)
    out.append((4, "Late", "trending", late, 999, 100, late + dt.timedelta(hours=48)))
    out.append((None, None, None, base, 5, 101, base + dt.timedelta(minutes=6)))
    return out


def _frame(spark, rows):
    cols = ["app_id", "name", "category", "timestamp", "player_count", "seq", "landed_at"]
    df = spark.createDataFrame(rows, "app_id bigint, name string, category string, timestamp timestamp, "
                                     "player_count bigint, seq bigint, landed_at timestamp")
    full = spark.createDataFrame([], LANDED)
    return full.unionByName(df.select(*cols), allowMissingColumns=True)


def _land(spark, rows, folder, name):
    _frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_summary_stream_equals_batch_rule(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    rows = sorted(_rows(), key=lambda r: r[6])
    _land(spark, rows[:9], landing, "a")
    history_stream.start_collection_summary(spark, landing + "/*", out, ckpt).awaitTermination()
    # Made-up poll with a wrong date years ahead: it must not close any other window.
    far = dt.datetime(2031, 1, 1)
    ahead = (1, "T1", "trending", far, 7, 1000, rows[9][6])
    _land(spark, [ahead], landing, "ahead")
    history_stream.start_collection_summary(spark, landing + "/*", out, ckpt).awaitTermination()
    _land(spark, rows[9:], landing, "b")
    rows = [*rows, ahead]
    history_stream.start_collection_summary(spark, landing + "/*", out, ckpt).awaitTermination()
    published = history_stream.read_collection_summary(spark, out).collect()
    # The last row landed on 3 March at 12:10, so the windows that ended a day before are final, and only those.
    assert sorted(r["window_start"] for r in published) == [dt.datetime(2025, 3, 1) + dt.timedelta(hours=h) for h in (0, 12, 24)]
    whole = history_stream.read_collection_summary(spark, out, complete=True).collect()
    got = {r["window_start"]: r for r in whole}
    assert len(got) == len(whole) == 7
    first = got[dt.datetime(2025, 3, 1, 0, 0)]
    # The late row is not counted; the row without an id is not counted either.
    assert (first["rows"], first["games"], first["total_players"], first["top_app_id"]) == (3, 3, 600, 3)
    batch = {r["window_start"]: r for r in history_stream.collection_summary(_frame(spark, rows)).collect()}
    assert {k: tuple(v) for k, v in batch.items()} == {k: tuple(v) for k, v in got.items()}


def test_open_windows_of_a_day_lie_in_one_file_per_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    _land(spark, _rows(), landing, "a")
    with tasks_kept_apart(spark):  # as when each task has much data
        history_stream.start_collection_summary(spark, landing + "/*", out, ckpt).awaitTermination()
    days = glob.glob(f"{out}/open/closes_on=*/batch_id=0")
    assert len(days) > 2 and all(len(glob.glob(f"{day}/*.parquet")) == 1 for day in days)


def test_a_collection_lands_in_one_file_per_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    at = dt.datetime(2025, 3, 1, 0, 5)
    # Made-up failed responses: only their storage matters here.
    rows = [(i, at + dt.timedelta(hours=i % 2), "steam_players", str(i), False, None) for i in range(40)]
    spark.createDataFrame(rows, snapshot_stream.RESPONSES_SCHEMA).repartition(5).write.parquet(f"{base}/landing/a")
    catalog = spark.createDataFrame([], "category string, category_rank int, app_id bigint")
    overrides = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "platform_overrides")
    snapshot_stream.start_snapshot_stream(spark, f"{base}/landing/*", f"{base}/state", f"{base}/ckpt", catalog, overrides).awaitTermination()
    files = glob.glob(f"{base}/state/responses/snapshot_key=*/batch_id=0/*.parquet")
    assert len(files) == 2 and spark.read.parquet(*files).count() == 40
