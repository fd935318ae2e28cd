"""Results do not depend on row order or partitioning, and enrichment never changes row counts."""

import pytest
from pyspark.sql import functions as F

import oracle
from launchpulse.operators import features, ranking, timeseries
from launchpulse.operators.signals import attach_details, attach_signals, external_signals
from launchpulse.sources.tables import read_table

OPS = {
    "launch_features": features.launch_features,
    "latest_attributes": features.latest_attributes,
    "retention_metrics": timeseries.retention_metrics,
    "temporal_patterns": timeseries.temporal_patterns,
    "zscore_anomalies": timeseries.zscore_anomalies,
    "top_game_per_snapshot": ranking.top_game_per_snapshot,
}


def _rows(df):
    return oracle.rows_of([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("name", sorted(OPS))
def test_independent_of_partitioning(spark, name):
    h = read_table(spark, oracle.data_dir("odd"), "snapshot_history")
    shuffled = h.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(11))
    one = h.coalesce(1)
    a, b, c = _rows(OPS[name](h)), _rows(OPS[name](shuffled)), _rows(OPS[name](one))
    assert a == b == c


def test_enrichment_keeps_row_counts(spark):
    d = oracle.data_dir("odd")
    r = read_table(spark, d, "api_responses")
    ov = read_table(spark, d, "platform_overrides")
    base = attach_details(r)
    n = base.count()
    assert attach_signals(base, external_signals(r, ov)).count() == n
    assert base.select("snapshot_ts", "app_id").distinct().count() == n
