"""Daily players of released titles over the coming week, forecast at the start of each month.

Titles lose players after launch and gain some at weekends, by much the same shares.  So a title's forecast is its mean of the
last week, times what that day of the week ahead usually keeps of the week before.  The usual share is the median over all
titles and the last eight weeks, each weighted by its players, which gives the least absolute error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from launchpulse.operators.conform import clean_history
from launchpulse.operators.features import daily_partials_from_rows
from launchpulse.operators.timeseries import period_means

#: Weeks before a cutoff whose days are compared with the week before them.
WEEKS = 8
#: Days since release from which a title has settled enough to be forecast.
SETTLED = 14
#: Shares are counted in thousandths, up to this one, so that few distinct ones remain to be ordered.
TOP_SHARE = 10


def _known_days(history: DataFrame) -> DataFrame:
    """Players per title and day, and the release date last told, by ``cutoff``: the first at which the polls were known."""
    typed = clean_history(history, ["app_id", "timestamp", "seq", "release_date", "player_count"], keep=["landed_at"])
    known = F.add_months(F.trunc(F.greatest("timestamp", "landed_at"), "month"), 1)
    return daily_partials_from_rows(
        typed.withColumn("cutoff", known), {"player_count": "players"}, {}, {"release_ts": "rel"}, ["cutoff", "app_id"])


def _releases(known: DataFrame) -> DataFrame:
    """Release date of each title as known at every cutoff before which it was polled."""
    told = known.groupBy("cutoff", "app_id").agg(F.max(F.struct("rel_ord", "rel_last")).alias("told"))
    so_far = Window.partitionBy("app_id").orderBy("cutoff")
    return told.select("cutoff", "app_id", F.to_date(F.max("told").over(so_far)["rel_last"]).alias("released"))


def _days_before_cutoffs(known: DataFrame) -> DataFrame:
    """Mean ``players`` of each title on each day of the last weeks before a cutoff, and ``level``, that of the week before.

    ``week`` counts back from 0, the last week before the cutoff; ``day_of`` counts the days of a week from 0.
    """
    last = F.trunc(F.date_add("day", 7 * (WEEKS + 1)), "month")
    seen = known.where(F.col("cutoff") <= last).withColumn("cutoff", F.explode(F.sequence("cutoff", last, F.expr("INTERVAL 1 MONTH"))))
    back = F.datediff("cutoff", "day") - 1
    days = seen.groupBy("cutoff", "app_id", F.floor(back / 7).cast("int").alias("week"), (6 - back % 7).alias("day_of")).agg(
        F.sum("players_sum").alias("total"), F.sum("players_n").alias("n"))
    before = Window.partitionBy("cutoff", "app_id").orderBy("week").rangeBetween(1, 1)
    return days.select("cutoff", "app_id", "week", "day_of", "total", "n", F.try_divide("total", "n").alias("players"),
                       F.try_divide(F.sum("total").over(before), F.sum("n").over(before)).alias("level"))


def _usual_shares(days: DataFrame, releases: DataFrame) -> DataFrame:
    """Weighted median ``share`` that each day of a week has of the title's level in the week before, by cutoff."""
    start = F.date_sub("cutoff", 7 * (F.col("week") + 1))
    settled = days.join(releases, ["cutoff", "app_id"]).where(
        (F.col("level") > 0) & F.col("players").isNotNull() & (F.col("week") < WEEKS) & (F.col("released") <= F.date_sub(start, SETTLED)))
    share = F.round(F.least(F.col("players") / F.col("level"), F.lit(TOP_SHARE)), 3)
    # Whole weights add up alike in any order.
    weights = settled.groupBy("cutoff", "day_of", share.alias("share")).agg(F.sum(F.ceil("level")).alias("weight"))
    group = Window.partitionBy("cutoff", "day_of")
    return weights.select(
        "cutoff", "day_of", "share", F.sum("weight").over(group.orderBy("share")).alias("up_to"), F.sum("weight").over(group).alias("all"),
    ).where("2 * up_to >= all").groupBy("cutoff", "day_of").agg(F.min("share").alias("share"))


def audience_forecast(history: DataFrame) -> DataFrame:
    """Forecast and real mean players of each settled title on each of the seven days from every first of a month on.

    Only polls made and landed before the cutoff are used.  Titles polled in the week before it and released two weeks or more
    ago count.  Without any title to learn from, the last week's mean is repeated.  Result: ``cutoff``, ``app_id``, ``day``,
    ``actual``, ``prediction``; days without polls have no row.
    """
    known = _known_days(history)
    days, releases = _days_before_cutoffs(known), _releases(known)
    levels = days.where("week = 0").groupBy("cutoff", "app_id").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("now"))
    titles = levels.join(releases, ["cutoff", "app_id"]).where(F.col("released") <= F.date_sub("cutoff", SETTLED))
    ahead = titles.select("cutoff", "app_id", "now", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_of"))
    made = ahead.join(_usual_shares(days, releases), ["cutoff", "day_of"], "left").select(
        F.col("cutoff").cast("timestamp").alias("cutoff"), "app_id", F.date_add("cutoff", F.col("day_of")).alias("day"),
        (F.coalesce("now", F.lit(0.0)) * F.coalesce("share", F.lit(1.0))).alias("prediction"))
    real = period_means(history, "D").select("app_id", F.to_date("bin").alias("day"), F.col("mean_players").alias("actual"))
    return made.join(real.where("actual IS NOT NULL"), ["app_id", "day"]).select("cutoff", "app_id", "day", "actual", "prediction")
