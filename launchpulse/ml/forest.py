"""Random forests of deep regression trees that grow in tasks and are kept as a table, so no process ever holds a whole forest.

Each tree has a bootstrap sample of its own.  A sample that is too large for one task is first cut into parts by the tree's
uppermost splits, which are chosen from sums over all rows; then every part grows on its own, until its leaves are pure.
Predictions meet only the parts of the trees that a row falls into.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import e, factorial

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.session import work_dir

#: Rows of a bootstrap sample that one task grows a tree on.
PART_ROWS = 500_000
#: Levels of a tree, below its uppermost splits.
MAX_DEPTH = 30
#: Thresholds to choose the uppermost splits from, for each feature, and the rows that they are taken from.
EDGES, EDGE_ROWS = 255, 10_000
#: A node with ``left`` 0 is a leaf; else rows up to the threshold go to ``left``, others to the node after it.
NODE = np.dtype([("feature", np.int16), ("left", np.int32), ("threshold", np.float64), ("value", np.float64)])
#: Chances that a bootstrap sample holds a row at most 0, 1, 2, ... times.
DRAWN = np.cumsum([1 / (e * factorial(k)) for k in range(12)])


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as a matrix; missing numbers rank above all others."""
    flat = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64)
    return np.where(np.isnan(flat), np.inf, flat).reshape(len(column), -1 if len(flat) else 0)


def leaves(nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``x`` falls into."""
    at, live = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(live := live[nodes["left"][at[live]] > 0]):
        here = nodes[at[live]]
        at[live] = here["left"] + (x[live, here["feature"]] > here["threshold"])
    return at


def grow(rows: np.ndarray, max_depth: int = MAX_DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the tree for rows of (times drawn, label, features ...), and by how much each feature lowers the squared error.

    All nodes of a level are split at once.  The order of the rows does not matter.
    """
    rows = rows[np.lexsort(rows.T)]
    w, y, x = rows[:, 0], rows[:, 1], rows[:, 2:]
    wy, node = w * y, np.zeros(len(rows), np.int64)
    orders = [np.argsort(column, kind="stable") for column in x.T]
    level_rows, size, made, levels, gains = np.arange(len(rows)), 1, 1, [], np.zeros(x.shape[1])
    for depth in range(max_depth + 1):
        starts = np.flatnonzero(np.diff(node[level_rows], prepend=-1))
        weight, total = np.add.reduceat(w[level_rows], starts), np.add.reduceat(wy[level_rows], starts)
        mixed = np.minimum.reduceat(y[level_rows], starts) < np.maximum.reduceat(y[level_rows], starts)
        level = np.zeros(size, NODE)
        level["value"] = total / weight
        levels.append(level)
        if depth == max_depth or not mixed.any():
            break
        best = np.full(size, -np.inf)
        for f, order in enumerate(orders):
            at_node, values = node[order], x[order, f]
            cut = np.flatnonzero((at_node[1:] == at_node[:-1]) & (values[1:] > values[:-1]))
            if not len(cut):
                continue
            sums = []
            for part in (w[order], wy[order]):
                run = np.cumsum(part)
                sums.append(run[cut] - (run - part)[starts][at_node[cut]])
            of = at_node[cut]
            score = sums[1] ** 2 / sums[0] + (total[of] - sums[1]) ** 2 / (weight[of] - sums[0])
            first = np.flatnonzero(np.diff(of, prepend=-1))
            top = np.maximum.reduceat(score, first)
            hits = np.flatnonzero(score == np.repeat(top, np.diff(first, append=len(of))))
            hits = hits[np.diff(of[hits], prepend=-1) > 0]
            better = top > best[of[first]]
            chosen, low = of[first][better], cut[hits][better]
            best[chosen] = top[better]
            middle = values[low] / 2 + values[low + 1] / 2
            level["feature"][chosen] = f
            level["threshold"][chosen] = np.where((middle >= values[low]) & (middle < values[low + 1]), middle, values[low])
        split = mixed & (best > -np.inf)
        if not split.any():
            break
        np.add.at(gains, level["feature"][split], np.maximum(best - total**2 / weight, 0)[split])
        level["left"][split] = made + 2 * np.arange(split.sum())
        goes_on = np.zeros(len(rows), bool)
        moved = level_rows[split[node[level_rows]]]
        goes_on[moved] = True
        here = level[node[moved]]
        node[moved] = here["left"] - made + (x[moved, here["feature"]] > here["threshold"])
        size, made = 2 * int(split.sum()), made + 2 * int(split.sum())
        orders = [order[np.argsort(node[order], kind="stable")] for order in (o[goes_on[o]] for o in orders)]
        level_rows = orders[0]
    return np.concatenate(levels), gains


def _samples(batch: pa.RecordBatch, top: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each tree its sample of the batch, as rows for ``grow``, and the part of the tree that each row belongs to."""
    x, y = _matrix(batch.column("x")), batch.column("y").to_numpy()
    draws = batch.column("draws").flatten().to_numpy().reshape(len(y), -1)
    for tree, nodes in enumerate(top):
        times = np.searchsorted(DRAWN, draws[:, tree])
        held = np.flatnonzero(times)
        yield tree, np.column_stack([times[held], y[held], x[held]]), leaves(nodes, x[held])


def _packed(tree: int, rows: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    parts = np.unique(part)
    return pa.record_batch({
        "tree": np.full(len(parts), tree, np.int32), "part": parts.astype(np.int32),
        "rows": pa.array([rows[part == p].tobytes() for p in parts], pa.binary())})


def _unpacked(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.concatenate([np.frombuffer(b.as_buffer(), np.float64) for b in column]).reshape(-1, width)


def _deal(batches: Iterator[pa.RecordBatch], top: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sample in _samples(batch, top):
            yield _packed(*sample)


def _grown(table: pa.Table, width: int) -> pa.Table:
    nodes, gains = grow(_unpacked(table.column("rows"), width + 2))
    return pa.table({
        "tree": table.column("tree")[:1], "part": table.column("part")[:1],
        "nodes": pa.array([nodes.tobytes()], pa.binary()), "gains": pa.array([gains], pa.list_(pa.float64()))})


def _sums(batches: Iterator[pa.RecordBatch], top: list[np.ndarray], large: set, edges: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows, weights and labels of the large parts, summed between the thresholds of each feature."""
    found: dict = {}
    for batch in batches:
        for tree, rows, part in _samples(batch, top):
            for p in np.unique(part).tolist():
                if (tree, p) in large:
                    own = rows[part == p]
                    sums = found.setdefault((tree, p), np.zeros((len(edges), 3, EDGES + 1)))
                    for f, edge in enumerate(edges):
                        at = np.searchsorted(edge, own[:, f + 2])
                        for k, values in enumerate((None, own[:, 0], own[:, 0] * own[:, 1])):
                            sums[f, k] += np.bincount(at, values, EDGES + 1)
    for (tree, p), sums in found.items():
        yield pa.record_batch({"tree": np.array([tree], np.int32), "part": np.array([p], np.int32), "rows": pa.array([sums.tobytes()], pa.binary())})


def _best_split(table: pa.Table, edges: list[np.ndarray]) -> pa.Table:
    """The split of a large part that lowers the squared error most; none if no threshold divides it."""
    each = _unpacked(table.column("rows"), len(edges) * 3 * (EDGES + 1))
    left = np.cumsum(np.sort(each, axis=0).sum(axis=0).reshape(len(edges), 3, EDGES + 1), axis=2)
    n, w, wy = left.transpose(1, 0, 2)
    rest = [side[:, -1:] - side for side in (n, w, wy)]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((n > 0) & (rest[0] > 0), wy**2 / w + rest[2] ** 2 / rest[1] - wy[:, -1:] ** 2 / w[:, -1:], -np.inf)
    f, at = np.unravel_index(np.argmax(gain), gain.shape)
    found = int(gain[f, at] > -np.inf)
    columns = {"feature": [int(f)], "threshold": [float(edges[f][min(at, len(edges[f]) - 1)])], "gain": [float(gain[f, at])],
               "below": [int(n[f, at])], "above": [int(rest[0][f, at])]}
    return pa.table({"tree": table.column("tree")[:1], "part": table.column("part")[:1], **columns}).slice(0, found)


def _uppermost(rows: DataFrame, trees: int, width: int, part_rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Splits that cut each tree's sample into parts of at most ``part_rows`` rows, and what each feature gains by them."""
    top, gains, count = [np.zeros(1, NODE) for _ in range(trees)], np.zeros((trees, width)), rows.count()
    large = {(tree, 0) for tree in range(trees)} if width and count > part_rows else set()
    if large:
        near = rows.where(F.pmod(F.col("draws")[0] * 1e9, F.lit(1e6)) < 1e6 * EDGE_ROWS / count).select("x").toArrow()
        x = _matrix(near.column("x").combine_chunks())
        edges = [np.unique(np.quantile(column, np.arange(1, EDGES + 1) / (EDGES + 1), method="lower")) for column in x.T]
    while large:
        splits = rows.mapInArrow(partial(_sums, top=top, large=large, edges=edges), "tree int, part int, rows binary").groupBy(
            "tree", "part").applyInArrow(
            lambda table: _best_split(table, edges), "tree int, part int, feature long, threshold double, gain double, below long, above long").collect()
        large = set()
        for s in splits:
            nodes = top[s.tree]
            nodes[s.part] = (s.feature, len(nodes), s.threshold, 0)
            large |= {(s.tree, len(nodes) + k) for k, n in enumerate((s.below, s.above)) if n > part_rows}
            top[s.tree] = np.concatenate([nodes, np.zeros(2, NODE)])
            gains[s.tree, s.feature] += s.gain
    return top, gains


def fit_forest(train: DataFrame, trees: int = 100, seed: int = 42, part_rows: int = PART_ROWS) -> ForestModel:
    """Grow a forest on ``app_id``, ``label`` and ``features``; equal rows and seeds give equal forests.

    The trees are written to a new folder below the shared one.
    """
    spark = train.sparkSession
    chance = lambda tree: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "app_id", "label", tree), 11) * F.lit(2.0**-53)
    rows = train.where("label IS NOT NULL").select(
        vector_to_array("features").alias("x"), F.col("label").cast("double").alias("y"),
        F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), chance).alias("draws"))
    first = rows.select(F.size("x")).first()
    if first is None:
        raise ValueError("a forest needs rows with a label")
    width = first[0]
    top, gains = _uppermost(rows, trees, width, part_rows)
    folder = work_dir(spark, "forest")
    tasks = max(4 * spark.sparkContext.defaultParallelism, sum(map(len, top)) // 8)
    (rows.mapInArrow(partial(_deal, top=top), "tree int, part int, rows binary").repartition(tasks, "tree", "part").groupBy("tree", "part")
     .applyInArrow(lambda table: _grown(table, width), "tree int, part int, nodes binary, gains array<double>").write.parquet(folder))
    return ForestModel(folder, top, gains)


def _fallen(batches: Iterator[pa.RecordBatch], top: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = _matrix(batch.column("x"))
        raw = np.ascontiguousarray(batch.column("x").flatten().to_numpy(zero_copy_only=False)).reshape(x.shape)
        for tree, nodes in enumerate(top):
            yield _packed(tree, raw, leaves(nodes, x))


def _values(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, nodes in zip(batch.column("rows"), batch.column("nodes")):
            flat = pa.array(np.frombuffer(rows.as_buffer(), np.float64))
            x = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, width, dtype=np.int32), flat)
            tree = np.frombuffer(nodes.as_buffer(), NODE)
            yield pa.record_batch({"x": x, "value": tree["value"][leaves(tree, _matrix(x))]})


class ForestModel(Model, MLReadable, MLWritable):
    """Adds ``prediction``, the mean of all trees, to rows with ``features``."""

    def __init__(self, folder: str, top: list[np.ndarray], gains: np.ndarray):
        super().__init__()
        self.folder, self.top, self.gains = folder, top, gains

    @property
    def trees(self) -> DataFrame:
        """The parts of all trees: ``tree``, ``part``, ``nodes`` and ``gains``."""
        return SparkSession.active().read.schema("tree int, part int, nodes binary, gains array<double>").parquet(self.folder)

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in what the splits gain, averaged over the trees."""
        width = self.gains.shape[1]
        sums = self.trees.groupBy("tree").agg(*(F.sum(F.col("gains")[f]) for f in range(width))).orderBy("tree").collect()
        gains = self.gains + np.array([r[1:] for r in sums])
        shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), np.finfo(float).tiny)
        return DenseVector(shares.sum(axis=0) / max(shares.sum(), np.finfo(float).tiny))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = dataset.withColumn("_x", vector_to_array("features"))
        fallen = rows.where("_x IS NOT NULL").select(F.col("_x").alias("x")).distinct().mapInArrow(
            partial(_fallen, top=self.top), "tree int, part int, rows binary")
        values = fallen.join(self.trees.drop("gains"), ["tree", "part"]).select("rows", "nodes").mapInArrow(
            partial(_values, width=self.gains.shape[1]), "x array<double>, value double")
        # Sorted first, since the last digits of a sum depend on its order.
        total = F.aggregate(F.array_sort(F.collect_list("value")), F.lit(0.0), lambda a, b: a + b)
        means = values.groupBy(F.col("x").alias("_x")).agg((total / len(self.top)).alias("prediction"))
        return rows.join(means, "_x", "left").select(*(F.col(f"`{c}`") for c in dataset.columns), "prediction")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        upper = {"top": [nodes.tolist() for nodes in self.model.top], "gains": self.model.gains.tolist()}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata=upper)
        self.model.trees.write.parquet(f"{path}/trees")


class _Reader(MLReader):
    def load(self, path: str) -> ForestModel:
        held = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        top = [np.array([tuple(node) for node in nodes], NODE) for nodes in held["top"]]
        model = ForestModel(f"{path}/trees", top, np.array(held["gains"]))
        model._resetUid(held["uid"])
        return model
