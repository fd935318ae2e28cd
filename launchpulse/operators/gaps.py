"""Filling the holes that failed requests left in the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FILLED_METRICS = ["player_count", "twitch_viewer_count", "google_trends_avg", "reddit_subscribers", "reddit_active_users",
                  "reddit_recent_posts", "twitter_recent_count"]


def _known(metric: str) -> Column:
    """Time, row id and value of a poll that has the metric; a player count of 0 is a failed request."""
    value = F.nanvl(F.col(metric).cast("double"), F.lit(None).cast("double"))
    value = F.nullif(value, F.lit(0.0)) if metric == "player_count" else value
    return F.when(value.isNotNull(), F.struct(F.unix_micros("timestamp").alias("t"), "seq", value.alias("v")))


def fill_history_gaps(history: DataFrame, max_hours: float = 48) -> DataFrame:
    """All rows of the history, with each gap between two near polls of its title put on the straight line between them.

    The nearest polls before and after that have the metric must be at most ``max_hours`` apart; other gaps stay.  Whole-number
    columns take the rounded value.  ``estimates`` lists what was filled in a row: ``metric`` and the unrounded ``value``.

    Neighbours are sought within each day of a title first, then among the first and last values of its other days, so no task
    sorts all polls of a title.
    """
    whole = F.col("app_id").isNotNull() & F.col("timestamp").isNotNull()
    polls = history.where(whole).withColumn("_day", F.to_date("timestamp"))
    known = {m: _known(m) for m in FILLED_METRICS}
    days = polls.groupBy("app_id", "_day").agg(
        *(F.max(k).alias(f"_last_{m}") for m, k in known.items()), *(F.min(k).alias(f"_first_{m}") for m, k in known.items()))
    title = Window.partitionBy("app_id")
    others = lambda *order: title.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    around = days.select(
        "app_id", "_day",
        *(F.max(f"_last_{m}").over(others("_day")).alias(f"_before_{m}") for m in known),
        *(F.min(f"_first_{m}").over(others(F.desc("_day"))).alias(f"_after_{m}") for m in known))
    day = Window.partitionBy("app_id", "_day")
    so_far = lambda *order: day.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = polls.join(around, ["app_id", "_day"]).select(
        *(polls[c] for c in history.columns),
        *(F.coalesce(F.max(k).over(so_far("timestamp", "seq")), f"_before_{m}").alias(f"_before_{m}") for m, k in known.items()),
        *(F.coalesce(F.min(k).over(so_far(F.desc("timestamp"), F.desc("seq"))), f"_after_{m}").alias(f"_after_{m}") for m, k in known.items()))

    def estimate(metric: str) -> Column:
        a, b, now = F.col(f"_before_{metric}"), F.col(f"_after_{metric}"), F.unix_micros("timestamp")
        share = F.coalesce(F.try_divide(now - a.t, b.t - a.t), F.lit(0.5))
        near = b.t - a.t <= int(max_hours * 3_600_000_000)
        return F.when(known[metric].isNull() & near, a.v + (b.v - a.v) * share)

    rows = rows.select(*history.columns, *(estimate(m).alias(f"_new_{m}") for m in known))

    def stored(column: str) -> Column:
        if column not in known:
            return F.col(column)
        kind, new = history.schema[column].dataType, F.col(f"_new_{column}")
        new = new if kind.typeName() in ("double", "float") else F.round(new)
        return F.coalesce(new.cast(kind), column).alias(column)

    made = F.array_compact(F.array(*(
        F.when(F.col(f"_new_{m}").isNotNull(), F.struct(F.lit(m).alias("metric"), F.col(f"_new_{m}").alias("value"))) for m in known)))
    filled = rows.select(*(stored(c) for c in history.columns), made.alias("estimates"))
    none = F.array().cast("array<struct<metric: string, value: double>>")
    return filled.unionByName(history.where(~whole).withColumn("estimates", none))


def filled_gaps(filled: DataFrame) -> DataFrame:
    """One row per value that ``fill_history_gaps`` filled; repeated rows of the history count once."""
    return filled.select("app_id", "timestamp", "seq", F.inline("estimates")).dropDuplicates(["seq", "metric"])
