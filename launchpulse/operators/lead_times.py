"""How early each platform's signal tells launches apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from launchpulse.operators.conform import clean_history
from launchpulse.operators.features import _last_over, _with_release, daily_partials_from_rows

SIGNALS = ["google_trends_avg", "reddit_subscribers", "reddit_active_users", "reddit_recent_posts", "twitter_recent_count",
           "twitch_viewer_count", "youtube_total_views"]


def with_mean_rank(rows: DataFrame, groups: Sequence[str], value: str, rank: str) -> DataFrame:
    """Add each row's rank by ``value`` within its group, from 1; equal values share their mean rank.

    Distinct values are counted first and ranked in stretches of near values, so no task sorts a whole group.
    """
    size = F.abs(F.col(value))
    # Square roots are rounded correctly, so a larger value never falls in an earlier stretch.
    counts = rows.groupBy(*groups, value).agg(F.count("*").alias("_n")).withColumn(
        "_stretch", F.floor(F.signum(value) * F.sqrt(F.sqrt(size)) * 4))
    up_to = lambda keys, order, last: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, last)
    stretches = counts.groupBy(*groups, "_stretch").agg(F.sum("_n").alias("_n")).select(
        *groups, "_stretch", F.coalesce(F.sum("_n").over(up_to(groups, "_stretch", -1)), F.lit(0)).alias("_earlier"))
    within = F.sum("_n").over(up_to([*groups, "_stretch"], value, Window.currentRow))
    ranks = counts.select(*groups, value, "_stretch", (within - (F.col("_n") - 1) / 2).alias("_within")).join(
        stretches, [*groups, "_stretch"]).select(*groups, value, (F.col("_earlier") + F.col("_within")).alias(rank))
    return rows.join(ranks, [*groups, value])


def signal_lead_times(history: DataFrame, weeks: int = 12, peak_days: int = 7) -> DataFrame:
    """Rank correlation of each signal, week by week before release, with the launch peak.

    A title's value in a week is its last one there.  Week 0 is the last before release.  ``rank_correlation`` is NULL where all
    values or all peaks are equal; weeks in which fewer than two titles have a value are left out.
    """
    rows = clean_history(history, ["app_id", "timestamp", "seq", "release_date", "player_count", *SIGNALS])
    daily = _with_release(daily_partials_from_rows(rows, {}, {"player_count": "players"}, {"release_ts": "rel"} | {s: s for s in SIGNALS}))
    before = F.datediff(F.col("_R"), F.col("day"))
    peak = F.max(F.when(before.between(1 - int(peak_days), 0), F.col("players_max"))).over(Window.partitionBy("app_id"))
    week = F.floor((before - 1) / 7).cast("int")
    by_week = (
        daily.withColumn("peak", peak.cast("double")).withColumn("weeks_before", week)
        .where(F.col("peak").isNotNull() & F.col("weeks_before").between(0, int(weeks)))
        .groupBy("app_id", "weeks_before").agg(F.first("peak").alias("peak"), *(_last_over(s).cast("double").alias(s) for s in SIGNALS))
    )
    pair = lambda s: F.struct(F.lit(s).alias("signal"), F.col(s).alias("value"))
    long = by_week.select("weeks_before", "peak", F.inline(F.array(*map(pair, SIGNALS)))).where("value IS NOT NULL")
    groups = ["signal", "weeks_before"]
    ranked = with_mean_rank(with_mean_rank(long, groups, "value", "by_value"), groups, "peak", "by_peak")
    varies = lambda c: F.min(c) < F.max(c)
    return ranked.groupBy(*groups).agg(
        F.count("*").alias("titles"),
        F.when(varies("by_value") & varies("by_peak"), F.corr("by_value", "by_peak")).alias("rank_correlation"),
    ).where("titles >= 2")
