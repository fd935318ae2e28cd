"""Whitening of embeddings: principal components of unit variance, from exact whole-number sums.

Tasks add up products of components as whole numbers, so neither the order of rows nor a large common offset costs accuracy.
Only the matrix of these sums, whose size depends on the number of dimensions alone, reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.llm.exact_spectrum import DIGITS, principal_components
from launchpulse.llm.whole_vectors import matrix, whole_vectors

CHUNK_ROWS = 4096
RESULT = "deviation decimal(38,0), whitened array<double>"


def product_sums(rows: DataFrame, width: int) -> np.ndarray:
    """Sums over all rows of the products of any two of 1, v[0], v[1], ..., as Python integers.

    The first entry is the number of rows, the rest of the first row the sum of each component.
    """
    upper = np.triu_indices(width + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            v = matrix(batch.column("v"), width)
            for first in range(0, len(v), CHUNK_ROWS):
                part = np.insert(v[first : first + CHUNK_ROWS], 0, 1, axis=1)
                # Sums below 2^53 are exact in double precision, larger ones need whole numbers of any length.
                short = len(part) * int(np.abs(part).max()) ** 2 < 1 << 53
                part = part.astype(np.float64 if short else object)
                product = part.T @ part
                total += product.astype(np.int64) if short else product
        sums = pa.array([Decimal(int(x)) for x in total[upper]], pa.decimal128(38, 0))
        yield pa.record_batch({"cell": pa.array(np.arange(len(upper[0]))), "total": sums})

    out = np.zeros((width + 1, width + 1), object)
    for cell, total in rows.select("v").mapInArrow(add, "cell long, total decimal(38,0)").groupBy("cell").agg(F.sum("total")).collect():
        i, j = upper[0][cell], upper[1][cell]
        out[i, j] = out[j, i] = int(total)
    return out


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """Coordinates of every vector along the strongest directions of the table, each with variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Components are taken as floor(scale * x).
    Repeated vectors count once for mean and covariance, but every row gets its result: ``vec_id``, ``deviation`` (squared
    distance from the mean times n squared, exact), ``whitened`` (one number for each component, strongest first) and, equal
    in all rows, ``n`` (different vectors), ``explained`` (each component's share of the variance) and ``identity_error``
    (largest difference between the covariance of the whitened vectors and the identity matrix).

    Rows whose vector is NULL, empty or holds a NULL or non-finite component are left out, and so are those of another length
    than most rows have.  Directions without variance give no component: with fewer than two different vectors, as in an
    empty table, ``whitened`` is empty.
    """
    usable = whole_vectors(vectors, scale)
    lengths = usable.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    width = lengths["d"] if lengths else 1
    usable = usable.where(F.size("v") == width)
    sums = product_sums(usable.select("v").distinct(), width)
    n, total = int(sums[0, 0]), sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(total, total)
    trace = sum(scatter.diagonal())
    values, directions = principal_components(scatter, components) if trace else ([], np.zeros((0, width), object))
    with localcontext(prec=DIGITS):
        # (n * x - total) / n, along a direction, over the deviation sqrt(value) / n
        weights = np.array([[float(c) for c in row / value.sqrt()] for row, value in zip(directions, values)]).reshape(-1, width)
        exact = np.vectorize(Decimal, otypes=[object])(weights) if values else np.zeros((0, width), object)
        identity = exact.dot(np.vectorize(Decimal, otypes=[object])(scatter)).dot(exact.T)
        error = max((abs(float(x - (i == j))) for (i, j), x in np.ndenumerate(identity)), default=0.0)
        explained = [float(value / int(trace)) for value in values]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column("v"), width)
            long = int(np.abs(v).max(initial=0)) * n + max(map(abs, total)) >= 1 << 28
            away = n * v.astype(object if long else np.int64) - (total if long else total.astype(np.int64))
            squares = (away * away).sum(axis=1)
            white = away.astype(np.float64) @ weights.T
            cuts = np.arange(len(v) + 1, dtype=np.int32) * len(weights)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"),
                "deviation": pa.array([Decimal(int(x)) for x in squares], pa.decimal128(38, 0)),
                "whitened": pa.ListArray.from_arrays(pa.array(cuts), pa.array(white.ravel())),
            })

    schema = f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, {RESULT}"
    return usable.mapInArrow(project, schema).select(
        "*", F.lit(n).cast("long").alias("n"), F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
