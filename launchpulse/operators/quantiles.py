"""Exact order statistics that never sort a whole group in one task.

A group can be very large (one category, one metric column of the whole
history), so its values are never ordered in one place.  Quantiles are found
in two steps:

1. A mergeable quantile sketch (``percentile_approx``) brackets every wanted
   rank: the sketch's rank error is at most ``n / accuracy``, so for groups of
   at least ``accuracy`` rows the values at ``q -/+ 3 / accuracy`` enclose the
   exact order statistics at position ``q * (n - 1)``.  Smaller groups use
   their whole range, which holds fewer than ``accuracy`` values.
2. One pass counts the values below each bracket and keeps only the values
   inside it, as (value, multiplicity) pairs; those few pairs are ordered per
   group and bracket to read off the exact values, interpolated linearly.

A bracket that misses its rank (which the sketch's guarantee rules out) fails
the query instead of returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_ACCURACY = 100_000


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """(group..., value, c): multiplicity of each non-NULL value per group."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).cast("double").alias("value"))
        .agg(F.count("*").alias("c"))
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: ``n`` and the quantiles ``probs`` (linear interpolation at q*(n-1)), NULLs skipped."""
    g = list(group_cols)
    probs = [float(q) for q in probs]
    k = len(probs)
    v = df.where(F.col(value_col).isNotNull()).select(*g, F.col(value_col).cast("double").alias("value"))
    eps = 3.0 / accuracy
    marks = [max(0.0, q - eps) for q in probs] + [min(1.0, q + eps) for q in probs]
    sketch = v.groupBy(*g).agg(
        F.count("*").alias("n"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.percentile_approx("value", marks, accuracy).alias("ap"),
    )
    # Below ``accuracy`` rows the sketch's rank error is under one row and the
    # bracket margin would not cover rounding, so small groups keep all values.
    small = F.col("n") < F.lit(accuracy)
    lo = [F.col("vmin") if marks[i] <= 0.0 else F.when(small, F.col("vmin")).otherwise(F.col("ap")[i]) for i in range(k)]
    hi = [F.col("vmax") if marks[k + i] >= 1.0 else F.when(small, F.col("vmax")).otherwise(F.col("ap")[k + i])
          for i in range(k)]
    brackets = sketch.select(
        *g, "n", *[lo[i].alias(f"lo{i}") for i in range(k)], *[hi[i].alias(f"hi{i}") for i in range(k)]
    )
    # One row per group: AQE broadcasts it when small; a skewed group is split if not.
    joined = _join_groups(v, brackets, g)
    below = joined.groupBy(*g).agg(
        *[F.count_if(F.col("value") < F.col(f"lo{i}")).alias(f"below{i}") for i in range(k)]
    )
    inside = F.filter(
        F.array(*[F.lit(i) for i in range(k)]),
        lambda i: (F.col("value") >= _pick("lo", i, k)) & (F.col("value") <= _pick("hi", i, k)),
    )
    cands = (
        joined.select(*g, "value", F.explode(inside).alias("k"))
        .groupBy(*g, "k", "value")
        .agg(F.count("*").alias("c"))
    )
    running = Window.partitionBy(*g, "k").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        _join_groups(cands, _join_groups(below, brackets.select(*g, "n"), g), g)
        .withColumn("below", _pick("below", F.col("k"), k))
        .withColumn("hi_rank", F.col("below") + F.sum("c").over(running))
        .withColumn("lo_rank", F.col("hi_rank") - F.col("c"))
    )
    q_of_k = F.array(*[F.lit(q) for q in probs])[F.col("k")]
    pos = q_of_k * (F.col("n") - 1)
    ranked = ranked.withColumn("p_lo", F.floor(pos)).withColumn("p_hi", F.ceil(pos)).withColumn("frac", pos - F.floor(pos))
    at = lambda p: F.min(F.when((F.col("lo_rank") <= F.col(p)) & (F.col(p) < F.col("hi_rank")), F.col("value")))
    per_k = ranked.groupBy(*g, "k").agg(
        at("p_lo").alias("v_lo"), at("p_hi").alias("v_hi"), F.first("frac").alias("frac")
    )
    value = F.when(
        F.col("v_lo").isNull() | F.col("v_hi").isNull(), F.raise_error(F.lit("quantile bracket missed its rank"))
    ).otherwise(F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
    per_k = per_k.select(*g, "k", value.cast("double").alias("qv"))
    wide = per_k.groupBy(*g).agg(*[F.max(F.when(F.col("k") == i, F.col("qv"))).alias(names[i]) for i in range(k)])
    return _join_groups(brackets.select(*g, "n"), wide, g, "left").select(*g, "n", *names)


def _join_groups(left: DataFrame, right: DataFrame, g: list[str], how: str = "inner") -> DataFrame:
    """Join on the group columns, treating NULL group values as equal."""
    if not g:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in g], *[c for c in right.columns if c not in g])
    cond = None
    for c in g:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in g])


def _pick(prefix: str, i, k: int) -> Column:
    """Column ``<prefix><i>`` for a literal or column index ``i``."""
    return F.array(*[F.col(f"{prefix}{j}") for j in range(k)])[i]
