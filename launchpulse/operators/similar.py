"""Earlier launches that looked most like a title before its release.

Titles are points whose coordinates are their standardized pre-release features.  A k-d tree, built from a bounded sample,
cuts the space into cells of similar size.  Each title first searches its own cell; the distance of its last find then rules
out every cell whose bounding box lies farther away, and only the others are searched too.  The result is exact, but for
equal distances in different cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from launchpulse.ml.prepare import CANDIDATE_FEATURES, fit_medians, fit_scaling, impute_exprs, scale_exprs, target_column
from launchpulse.operators.features import launch_features

CELL_TITLES = 2000
SAMPLE_TITLES = 20_000
#: Titles that search one cell in the same task.
VISITORS = 20_000
CHUNK = 256
COLUMNS = ["app_id", "released", "x", "similar_app_id", "distance", "peak_players"]
FOUND = "app_id bigint, released double, x array<double>, similar_app_id bigint, distance double, peak_players bigint"


def build_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value of each cut, node by node; each halves its points across their widest dimension."""
    dims, cuts = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1)
    groups = [sample]
    for node in range(2**depth - 1):
        points = groups[node]
        if len(points):
            dims[node] = int(np.ptp(points, axis=0).argmax())
            cuts[node] = np.median(points[:, dims[node]])
        right = points[:, dims[node]] > cuts[node]
        groups += [points[~right], points[right]]
    return dims, cuts


def cell_of(points: np.ndarray, dims: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Number of each point's cell."""
    node = np.zeros(len(points), int)
    for _ in range(len(dims).bit_length()):
        node = 2 * node + 1 + (points[np.arange(len(points)), dims[node]] > cuts[node])
    return node - len(dims)


def nearest_in_cell(asking: pd.DataFrame, cell: pd.DataFrame, k: int, lead_days: float) -> pd.DataFrame:
    """The ``k`` nearest titles of a cell that were released early enough, for each title that asks.

    A title that finds nothing has one row without a find.
    """
    cell = cell.sort_values("app_id")
    ids, peaks, released = (cell[c].to_numpy() for c in ("app_id", "peak", "released"))
    points = np.stack(cell["x"]) if len(cell) else np.zeros((0, len(asking["x"].iloc[0])))
    out = []
    for first in range(0, len(asking), CHUNK):
        part = asking.iloc[first : first + CHUNK]
        away = np.sqrt(((np.stack(part["x"])[:, None] - points) ** 2).sum(axis=2))
        away[released[None] > part["released"].to_numpy()[:, None] - lead_days] = np.inf
        order = np.argsort(away, axis=1, kind="stable")[:, :k]
        near = np.take_along_axis(away, order, axis=1)
        row, at = np.nonzero(np.isfinite(near))
        found = part.iloc[row][["app_id", "released", "x"]].assign(
            similar_app_id=ids[order[row, at]], distance=near[row, at], peak_players=peaks[order[row, at]])
        out += [found, part.loc[~part["app_id"].isin(found["app_id"]), ["app_id", "released", "x"]]]
    return pd.concat(out).reindex(columns=COLUMNS).astype({"similar_app_id": "Int64", "peak_players": "Int64"})


def comparable_launches(history: DataFrame, k: int = 5, lead_days: int = 7) -> DataFrame:
    """The ``k`` earlier launches most like each title, with the peak audience that they reached.

    Titles without any pre-release figure are left out.  Gaps take a feature's median, and features are standardized.  A
    candidate has a known peak and was released at least ``lead_days`` before the title; equal distances go to the lower id.
    """
    table = launch_features(history)
    target, before = target_column(table), [c for c in table.columns if c.endswith("_pre")]
    names = [c for c in CANDIDATE_FEATURES if c in table.columns]
    table = table.where(F.coalesce(*(F.col(c).cast("double") for c in before)).isNotNull()).select(
        "app_id", "release_date", F.col(target).alias("peak"), *(F.col(c).cast("double").alias(c) for c in names)).persist()
    medians = {c: m or 0.0 for c, m in fit_medians(table, names).items()}
    filled = table.select("app_id", "release_date", "peak", *impute_exprs(names, medians))
    days = F.unix_micros("release_date") / 86_400_000_000
    points = filled.select("app_id", days.alias("released"), "peak", F.array(*scale_exprs(names, fit_scaling(filled, names))).alias("x")).persist()
    n = points.count()
    depth = max(0, (n // CELL_TITLES).bit_length())
    sample = points.orderBy(F.xxhash64("app_id")).limit(SAMPLE_TITLES).select("x").toPandas()["x"]
    dims, cuts = build_tree(np.stack(sample) if n else np.zeros((0, len(names))), depth)
    parts = max(1, -(-n // VISITORS))

    def place(batches):
        for batch in batches:
            yield batch.assign(cell=cell_of(np.stack(batch["x"]), dims, cuts) if len(batch) else 0)

    placed = points.mapInPandas(place, "app_id bigint, released double, peak bigint, x array<double>, cell int").persist()
    candidates = placed.where("peak IS NOT NULL").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    extent = [f(F.col("x")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(len(names))]
    boxes = placed.where("peak IS NOT NULL").groupBy("cell").agg(F.min("released").alias("since"), *extent).orderBy("cell").toPandas()
    low, high = (boxes[[f"{name}{i}" for i in range(len(names))]].to_numpy() for name in ("low", "high"))

    def search(asking: DataFrame) -> DataFrame:
        visits = asking.select("app_id", "released", "x", "cell", F.pmod(F.xxhash64("app_id"), F.lit(parts)).cast("int").alias("part"))
        look = lambda mine, cell: nearest_in_cell(mine, cell, k, lead_days) if len(mine) else pd.DataFrame(columns=COLUMNS)
        return visits.groupBy("cell", "part").cogroup(candidates.groupBy("cell", "part")).applyInPandas(look, FOUND)

    def others(batches):
        for batch in batches:
            x, since = np.stack(batch["x"])[:, None] if len(batch) else np.zeros((0, 1, len(names))), boxes["since"].to_numpy()
            away = np.sqrt((np.maximum(0, np.maximum(low - x, x - high)) ** 2).sum(axis=2))
            open_ = (away < batch["limit"].to_numpy()[:, None]) & (since <= batch["released"].to_numpy()[:, None] - lead_days)
            row, cell = np.nonzero(open_ & (boxes["cell"].to_numpy() != batch["cell"].to_numpy()[:, None]))
            yield batch.iloc[row][["app_id", "released", "x"]].assign(cell=boxes["cell"].to_numpy()[cell])

    own = search(placed).persist()
    reach = own.groupBy("app_id").agg(F.when(F.count("distance") < k, float("inf")).otherwise(F.max("distance")).alias("limit"))
    more = search(placed.drop("peak").join(reach, "app_id").select("app_id", "released", "x", "cell", "limit")
                  .mapInPandas(others, "app_id bigint, released double, x array<double>, cell int"))
    order = Window.partitionBy("app_id").orderBy("distance", "similar_app_id")
    return own.unionByName(more).where("similar_app_id IS NOT NULL").select(
        "app_id", F.row_number().over(order).alias("rank"), "similar_app_id", "distance", "peak_players").where(F.col("rank") <= k)
