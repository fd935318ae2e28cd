"""Modelling jobs: prepare the launch-feature table, train, score, rank and save forecasts.

Every job reads the history as it is now and fits only the models it reports on.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.ml import models as mdl
from launchpulse.ml import prepare as prep
from launchpulse.ml import audience, monitoring, outlook, validation
from launchpulse.operators.features import launch_features
from launchpulse.session import use_utc, work_dir
from launchpulse.sources.tables import read_table


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return launch_features(read_table(spark, tables_dir, "snapshot_history"))


def _prepared(spark: SparkSession, tables_dir: str) -> mdl.Prepared:
    return mdl.prepare(_features(spark, tables_dir))


def model_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.model_dataset(_features(spark, tables_dir))[0]


def impute_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds, feats = prep.model_dataset(_features(spark, tables_dir))
    return prep.impute_median(ds, feats)[0]


def train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds, feats = prep.model_dataset(_features(spark, tables_dir))
    return prep.train_test_split(prep.impute_median(ds, feats)[0])


def standardize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return p.standardized


def _model_predictions(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return mdl.score(mdl.fit_pipeline(p, name), mdl.test_rows(p))


def linear_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_predictions(spark, tables_dir, "linear_regression")


def random_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_predictions(spark, tables_dir, "random_forest")


def gradient_boosting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_predictions(spark, tables_dir, "gradient_boosting")


def score_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return mdl.score(mdl.fit_pipeline(p, "linear_regression"), mdl.test_rows(p).drop("label"))


def feature_importances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    trees = {k: mdl.fit_pipeline(p, k) for k in ("random_forest", "gradient_boosting")}
    return mdl.feature_importances(spark, trees, p.features)


def model_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train all three models, rank them by test RMSE, and save the best pipeline."""
    p = _prepared(spark, tables_dir)
    pipelines, preds, seconds = mdl.train_all(p)
    board = mdl.leaderboard(p, preds, seconds).cache()
    best = board.where(F.col("rank") == 1).select("model").first()
    if best is not None:
        pipelines[best["model"]].write().overwrite().save(os.path.join(work_dir(spark, "best-model"), "pipeline"))
    return board


def model_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the best pipeline, load it back, and score the test titles with both."""
    p = _prepared(spark, tables_dir)
    pipelines, preds, seconds = mdl.train_all(p)
    best = mdl.leaderboard(p, preds, seconds).where(F.col("rank") == 1).select("model").first()["model"]
    path = os.path.join(work_dir(spark, "model-roundtrip"), "pipeline")
    pipelines[best].write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    raw = mdl.test_rows(p).drop("label")
    saved = mdl.score(pipelines[best], raw).withColumnRenamed("prediction", "prediction_saved")
    back = mdl.score(loaded, raw).withColumnRenamed("prediction", "prediction_loaded")
    return saved.join(back, "app_id")


def forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return validation.forecast_backtest(read_table(spark, tables_dir, "snapshot_history"))


def tune_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune the forest over the default grid and save the best pipeline in the session's work folder."""
    return validation.tune_forecast(_features(spark, tables_dir), os.path.join(work_dir(spark, "tuned-model"), "pipeline"))


def audience_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return audience.audience_forecast(read_table(spark, tables_dir, "snapshot_history"))


def monitor_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor the forecast over all months, with its models and finished months in a new work folder."""
    use_utc(spark)
    return monitoring.monitor_forecast(read_table(spark, tables_dir, "snapshot_history"), work_dir(spark, "monitoring"))


def launch_outlook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return outlook.launch_outlook(read_table(spark, tables_dir, "snapshot_history"))
