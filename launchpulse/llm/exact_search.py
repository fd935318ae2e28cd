"""Exact top-k search by inner product: tiles of queries times shards of vectors, best lists merged as a tree.

Vectors are dealt into shards and queries into tiles.  Each pair of a tile and a shard is one matrix product, of which
every query keeps its ``k`` best; these lists are then merged ``FAN_IN`` at a time, query by query.  Components are whole
numbers after scaling, so products are exact in double precision and ties are decided by vector id alone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1024
SHARD_ROWS = 8192
LEAST_SHARDS = 48
FAN_IN = 8


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``id``, ``v`` = floor(scale * x) and the length ``d`` of every vector that holds finite numbers only."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (
        vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", number))
        .select(F.col("vec_id").cast("long").alias("id"), F.size("embedding").alias("d"),
                F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("v"))
        .dropDuplicates(["id"])
    )


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, and the vectors as rows of a matrix."""
    ids = rows["id"].to_numpy()
    order = np.argsort(ids)
    return ids[order], rows["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]


def tile_best(queries: pa.Table, rows: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of each query's ``k`` best rows, equal scores by smaller id."""
    (query_ids, q), (ids, x) = _matrix(queries), _matrix(rows)
    scores = q @ x.T
    at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    own = np.flatnonzero(ids[at] == query_ids)
    scores[own, at[own]] = -np.inf
    if len(ids) > k:
        limit = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
        above, level = scores > limit, scores == limit
        keep = above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    else:
        keep = np.ones(scores.shape, bool)
    i, j = np.nonzero(keep & (scores > -np.inf))
    return query_ids[i], ids[j], scores[i, j].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Callable[[Column], Column], k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best other vectors of each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``, other columns are ignored; ``is_query`` is a condition on the id.  The
    score is the inner product of the vectors after floor(scale * x).  Vectors that are NULL, empty or hold a NULL or
    non-finite component take no part, nor do rows without an id.  Vectors of different lengths never meet.  Rows that
    repeat an id are one vector.  Fewer than ``k`` candidates give fewer rows, an empty table none.
    """
    usable = whole_vectors(vectors, scale)
    n, asked = usable.agg(F.count("*"), F.count_if(is_query(F.col("id")))).first()
    shards, tiles = max(LEAST_SHARDS, -(-n // SHARD_ROWS)), max(1, -(-asked // TILE_ROWS))
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    queries = usable.where(is_query(F.col("id"))).select("*", part(tiles).alias("tile"), every(shards).alias("shard"))
    # both sides of a cogroup need columns of their own
    rows = usable.select(*(F.col(c).alias(c) for c in usable.columns), part(shards).alias("shard"), every(tiles).alias("tile"))

    def multiply(tile: pa.Table, shard: pa.Table) -> pa.Table:
        if tile.num_rows and shard.num_rows:
            query, found, score = tile_best(tile, shard, k)
            first = np.flatnonzero(np.diff(query, prepend=query[0] - 1)) if len(query) else query
            lists = np.append(first, len(query)).astype(np.int32)
            top = pa.StructArray.from_arrays([pa.array(-score), pa.array(found)], ["less", "vec_id"])
            part_of = np.full(len(first), shard["shard"][0].as_py())
            return pa.table({"query_id": query[first], "part": part_of, "top": pa.ListArray.from_arrays(lists, top)})
        return pa.table({"query_id": pa.array([], pa.int64()), "part": pa.array([], pa.int64()),
                         "top": pa.array([], pa.list_(pa.struct([("less", pa.int64()), ("vec_id", pa.int64())])))})

    keys = ["tile", "shard", "d"]
    tops = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        multiply, "query_id long, part long, top array<struct<less: long, vec_id: long>>")
    while shards > 1:
        shards = -(-shards // FAN_IN)
        tops = (
            tops.groupBy("query_id", F.expr(f"part div {FAN_IN}").alias("part"))
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
        )
    return tops.select("query_id", F.posexplode("top").alias("rank", "best")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "best.vec_id", (-F.col("best.less")).alias("score"))
