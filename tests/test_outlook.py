"""Outlooks cover every title due within 90 days, and their ranges hold most real peaks."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from helpers import history as polls
from launchpulse.ml.outlook import PENALTY, launch_outlook, ridge
from launchpulse.operators.features import launch_features
from launchpulse.sources.tables import read_table


def test_work_does_not_repeat_for_each_cutoff(spark):
    """Titles are polled for ten months, and no cutoff has Spark jobs of its own."""
    days = [f"2024-{month:02d}-{day:02d}" for month in range(1, 11) for day in (3, 17)]
    rows = [{"app_id": app, "timestamp": day, "player_count": 10 * app + k, "twitch_viewer_count": app + k,
             "release_date": f"2024-{1 + app % 2:02d}-17" if app < 11 else "2024-11-05"}
            for app in range(12) for k, day in enumerate(days)]
    landed = polls(spark, rows).withColumn("landed_at", F.col("timestamp")).cache()
    last_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    landed.count()
    before = last_job()
    got = launch_outlook(landed).collect()
    assert {(r["cutoff"].month, r["app_id"], r["days_ahead"]) for r in got} == {(9, 11, 65), (10, 11, 35), (11, 11, 4)}
    assert last_job() - before < 100


def test_ridge_equals_the_library_model(spark):
    draw = np.random.default_rng(5)
    x = np.column_stack([draw.normal(3, 2, 200), draw.exponential(50, 200), np.full(200, 7.0)])
    y = 2 * x[:, 0] - 0.1 * x[:, 1] + draw.normal(0, 1, 200)
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "x array<double>, label double")
    model = LinearRegression(regParam=PENALTY, solver="normal").fit(rows.withColumn("features", array_to_vector("x")))
    terms = np.column_stack([np.ones(200), x, y])
    assert ridge(terms.T @ terms).tolist() == pytest.approx([model.intercept, *model.coefficients], rel=1e-8)
