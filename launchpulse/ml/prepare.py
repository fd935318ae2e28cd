"""Training table, median imputation, repeatable split and standardisation.

Fitted statistics (medians, means, deviations) are a handful of numbers per
feature; they are collected once and frozen into SQL expressions, so the same
transformation is applied to training, test and new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchpulse.operators.quantiles import exact_quantiles

TARGET_PREFIX = "steam_peak_players_"
CANDIDATE_FEATURES = [
    "metacritic_score",
    "google_trends_avg_pre",
    "reddit_posts_avg_pre",
    "twitter_count_avg_pre",
    "reddit_subs_pre",
    "reddit_active_pre",
    "youtube_total_views_pre",
    "youtube_avg_likes_pre",
]


def target_column(features: DataFrame) -> str:
    for c in features.columns:
        if c.startswith(TARGET_PREFIX):
            return c
    raise ValueError(f"no column starting with {TARGET_PREFIX!r}")


def model_dataset(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """(app_id, label, features...) of titles with a known target; all-NULL features are dropped."""
    target = target_column(features)
    present = [c for c in CANDIDATE_FEATURES if c in features.columns]
    rows = features.where(F.col(target).isNotNull())
    if present:
        counts = rows.agg(*[F.count(c).alias(c) for c in present]).first()
        present = [c for c in present if counts[c] > 0]
    ds = rows.select(
        "app_id", F.col(target).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in present]
    )
    return ds, present


def fit_medians(df: DataFrame, feature_cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each feature's non-NULL values."""
    if not feature_cols:
        return {}
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).alias("v")) for c in feature_cols])).alias("kv")
    ).select("kv.f", "kv.v")
    rows = exact_quantiles(long, ["f"], "v", [0.5], ["m"]).collect()
    found = {r["f"]: r["m"] for r in rows}
    return {c: found.get(c) for c in feature_cols}


def impute_exprs(feature_cols: Sequence[str], medians: dict[str, float | None]) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(medians.get(c)).cast("double")).alias(c) for c in feature_cols]


def impute_median(
    df: DataFrame, feature_cols: Sequence[str], fit_on: DataFrame | None = None
) -> tuple[DataFrame, dict[str, float | None]]:
    """Fill each feature's NULLs with its median over ``fit_on`` (default: ``df``)."""
    medians = fit_medians(fit_on if fit_on is not None else df, feature_cols)
    others = [c for c in df.columns if c not in feature_cols]
    return df.select(*others, *impute_exprs(feature_cols, medians)), medians


def test_fraction(key: Column, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as a fraction of 2^32."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def train_test_split(df: DataFrame, seed: int = 42, test_size: float = 0.2, min_rows: int = 10) -> DataFrame:
    """(app_id, split) by a keyed hash; tiny tables or an empty side put every title in both sets."""
    tagged = df.select("app_id", (test_fraction(F.col("app_id"), seed) < F.lit(float(test_size))).alias("_test"))
    counts = tagged.agg(F.count("*").alias("n"), F.count_if("_test").alias("t")).first()
    n, t = counts["n"], counts["t"]
    if n < min_rows or t == 0 or t == n:
        return tagged.select("app_id", F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split"))
    return tagged.select("app_id", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def fit_scaling(train: DataFrame, feature_cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per feature over the training rows (deviation 0 becomes 1)."""
    if not feature_cols:
        return {}
    row = train.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(feature_cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(feature_cols)],
    ).first()
    out = {}
    for i, c in enumerate(feature_cols):
        m = row[f"m_{i}"] if row[f"m_{i}"] is not None else 0.0
        s = row[f"s_{i}"]
        out[c] = (float(m), 1.0 if not s else float(s))
    return out


def scale_exprs(feature_cols: Sequence[str], scaling: dict[str, tuple[float, float]]) -> list[Column]:
    return [((F.col(c) - F.lit(scaling[c][0])) / F.lit(scaling[c][1])).alias(c) for c in feature_cols]


def standardize(
    imputed: DataFrame, split: DataFrame, feature_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Scale every (app_id, split) row with the training rows' mean and population deviation."""
    rows = imputed.join(split, "app_id")
    scaling = fit_scaling(rows.where(F.col("split") == "train"), feature_cols)
    return rows.select("app_id", "split", "label", *scale_exprs(feature_cols, scaling)), scaling
