"""A monitoring run goes on where an earlier one ended, and later polls change no finished month."""

import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from launchpulse.ml.monitoring import finished_months, monitor_forecast
from launchpulse.sources.tables import read_table


def test_monitoring_continues(spark, sf001):
    history = read_table(spark, sf001, "snapshot_history")
    monitor = lambda rows, folder: sorted(map(tuple, monitor_forecast(rows, folder, trees=3).collect()))
    whole, stepwise = (tempfile.mkdtemp(prefix="monitoring-test-") for _ in range(2))
    expected = monitor(history, whole)
    assert len(expected) > 4 and expected[0][3] == expected[0][4]
    for before, row in zip(expected, expected[1:]):
        assert (row[2] != before[2]) == before[5]
    until = F.lit(expected[2][0])
    first = monitor(history.where((F.col("timestamp") < until) & (F.col("landed_at") < until)), stepwise)
    close = lambda a, b: all(x == y or abs(x - y) < 1e-6 * abs(y) for r, s in zip(a, b, strict=True) for x, y in zip(r, s))
    assert close(first, expected[:3])
    assert close(monitor(history, stepwise), expected)
    for row in finished_months(spark, stepwise).collect():
        PipelineModel.load(f"{stepwise}/models/{row['next_model']}")
