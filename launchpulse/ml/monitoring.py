"""Month by month: is the deployed forecast still better than one trained on newer launches?

Everything that a later month needs lies in the monitoring folder: ``models`` holds each model that was ever deployed, with its
medians and feature list, and ``months`` one row per finished month.  A month's row is written last, so a run that was stopped
goes on with the first month that has none.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from launchpulse.ml import prepare as prep
from launchpulse.ml.models import score
from launchpulse.ml.validation import CONCURRENT_FITS, MIN_TITLES, features_at_cutoffs, fit_forest, medians_by

REPORT = "cutoff timestamp, n_new bigint, deployed_from timestamp, deployed_rmse double, challenger_rmse double, replaced boolean"
#: The report of a month, and the model that is deployed after it.
MONTH = f"{REPORT}, next_from timestamp, next_model string"


def finished_months(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the months that earlier runs finished."""
    try:
        return spark.read.schema(MONTH).parquet(f"{folder}/months")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MONTH)


def _error(model: PipelineModel, titles: DataFrame) -> float:
    return score(model, titles).agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]


def monitor_forecast(history: DataFrame, folder: str, trees: int = 50, max_depth: int = 5, seed: int = 42) -> DataFrame:
    """Compare the deployed model with a challenger on each month's new launches; the better one is deployed from then on.

    Cutoffs, training titles and features are those of ``forecast_backtest``.  The challenger of a month knows what was known a
    month earlier, and is scored on the titles that can be trained on since.  The first challenger is deployed at once.  Months
    without new titles, or with fewer than ten titles to train on, have no row.
    """
    spark = history.sparkSession
    known = features_at_cutoffs(history)
    target = prep.target_column(known)
    features = [c for c in prep.CANDIDATE_FEATURES if c in known.columns]
    ready = known.where((F.col("release_date") <= F.col("cutoff").cast("timestamp") - F.expr("INTERVAL 7 DAYS")) & F.col(target).isNotNull())
    previous = F.add_months("cutoff", -1)
    was_ready = F.lag("cutoff").over(Window.partitionBy("app_id").orderBy("cutoff")).eqNullSafe(previous)
    titles = ready.select("cutoff", previous.alias("previous"), "app_id", F.col(target).cast("double").alias("label"), *features, (~was_ready).alias("new")).persist()
    counts = {r["cutoff"]: r for r in titles.groupBy("cutoff", "previous").agg(F.count("*").alias("all"), F.count_if("new").alias("new")).collect()}
    months = sorted(finished_months(spark, folder).collect(), key=lambda r: r["cutoff"])
    done = months[-1]["cutoff"].date() if months else None
    due = [c for c, r in sorted(counts.items()) if r["new"] and (done is None or c > done)
           and r["previous"] in counts and counts[r["previous"]]["all"] >= MIN_TITLES]
    medians = medians_by(titles, "cutoff", features) if due else {}

    def challenger(cutoff) -> PipelineModel:
        known_then = counts[cutoff]["previous"]
        return fit_forest(titles.where(F.col("cutoff") == known_then), features, medians[known_then], trees, max_depth, 1.0, seed)

    def deploy(model: PipelineModel) -> str:
        name = uuid.uuid4().hex
        model.save(f"{folder}/models/{name}")
        return name

    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        challengers = dict(zip(due, pool.map(challenger, due)))
    since, name = (months[-1]["next_from"], months[-1]["next_model"]) if months else (None, None)
    midnight = lambda day: F.lit(day).cast("timestamp")
    for cutoff in due:
        trained = counts[cutoff]["previous"]
        if name is None:
            since, name = trained, deploy(challengers[cutoff])
        new = titles.where((F.col("cutoff") == cutoff) & F.col("new"))
        ours, theirs = _error(PipelineModel.load(f"{folder}/models/{name}"), new), _error(challengers[cutoff], new)
        row = [midnight(cutoff), F.lit(counts[cutoff]["new"]), midnight(since), F.lit(ours), F.lit(theirs), F.lit(theirs < ours)]
        if theirs < ours:
            since, name = trained, deploy(challengers[cutoff])
        columns = [c.split()[0] for c in MONTH.split(", ")]
        month = spark.range(1).select(*(v.alias(c) for c, v in zip(columns, [*row, midnight(since), F.lit(name)])))
        month.coalesce(1).write.mode("append").parquet(f"{folder}/months")
    titles.unpersist()
    return finished_months(spark, folder).drop("next_from", "next_model")
