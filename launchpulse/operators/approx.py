"""Approximate dashboard aggregates that stay cheap at any scale.

Both use mergeable sketches (quantile summaries and HyperLogLog++), so
partial results combine map-side and no group is ever materialised whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.operators.conform import clean_history


def approx_category_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (category, UTC day): exact row count and approximate p50, p90, p99 of player counts."""
    h = clean_history(history, ["app_id", "timestamp", "category", "player_count"]).where(
        F.col("category").isNotNull()
    )
    qs = F.percentile_approx("player_count", [0.5, 0.9, 0.99], accuracy)
    g = h.groupBy("category", F.to_date("timestamp").alias("day")).agg(F.count("*").alias("n"), qs.alias("q"))
    return g.select(
        "category",
        "day",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_active_titles(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (category, Monday-start UTC week): exact rows and an HLL estimate of distinct titles."""
    h = clean_history(history, ["app_id", "timestamp", "category"]).where(F.col("category").isNotNull())
    week = F.date_trunc("week", "timestamp").cast("date")
    return h.groupBy("category", week.alias("week")).agg(
        F.count("*").alias("rows"), F.approx_count_distinct("app_id", rsd).alias("titles")
    )
